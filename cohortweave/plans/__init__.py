"""End-to-end jobs that read inputs, compose operators, and write outputs and reports under ``out_dir``.

Each job writes its main result to ``<out_dir>/table`` as Parquet, and any CSV export to ``<out_dir>/csv``.
Rerunning a job overwrites them.
"""
