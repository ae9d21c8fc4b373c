"""Ready-made questions about one study: functions of a session and the folder that holds the study's tables.

They bind operators and jobs to the standard tables with the default settings. Where a job writes files, they go to
scratch space that lasts as long as the application; call the job in :mod:`cohortweave.plans` to keep them. Beside
each module, a ``_sql`` module states the same results in DuckDB SQL, which the tests compare them with.
"""
