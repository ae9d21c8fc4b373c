"""Command-line interface: one subcommand per end-to-end job, plus ``query`` for the predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortweave import filesystem, presets
from cohortweave.errors import ForeignOutputError, MissingInputError, UnusableDataError
from cohortweave.operators.confusion import Bootstrap
from cohortweave.operators.expression import Measurements
from cohortweave.operators.features import FeatureTable
from cohortweave.operators.proteins import ResidueConstants
from cohortweave.operators.variants import SIGNIFICANCE_THRESHOLD
from cohortweave.plans import sparse_sets, training
from cohortweave.plans.cohorts import build_matrix_from_files
from cohortweave.plans.cutoff_tests import build_cutoff_tests
from cohortweave.plans.diagnoses import (
    balance_classes,
    diagnose_held_out,
    diagnosed_biomarkers,
)
from cohortweave.plans.embeddings import build_embeddings
from cohortweave.plans.environment import (
    EnvironmentInputs,
    build_environment_table,
    build_weather_table,
    load_air_files,
)
from cohortweave.plans.evaluation import GroupedValidation
from cohortweave.plans.gene_space import build_gene_space
from cohortweave.plans.panel import build_diagnostic_panel
from cohortweave.plans.patients import (
    build_sparse_study_sets,
    build_study_training_sets,
    classify_held_out_cohorts,
    read_patient_matrix,
)
from cohortweave.plans.proteins import build_protein_table
from cohortweave.plans.study import run_study
from cohortweave.plans.variants import filter_downloads
from cohortweave.queries import (
    environment,
    expression,
    features,
    files,
    models,
    patients,
    profiles,
    proteins,
    sampling,
    streams,
    variants,
)
from cohortweave.session import build_session
from cohortweave.sources.downloads import PATTERNS, DownloadFolder
from cohortweave.sources.fasta import read_protein_entries
from cohortweave.sources.incidence import DEFAULT_COUNTRY
from cohortweave.sources.lines import FILE_STEM, FileSet
from cohortweave.sources.tables import StudyTables, write_table

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]

_QUERY_MODULES = (
    files,
    expression,
    variants,
    environment,
    proteins,
    patients,
    profiles,
    features,
    sampling,
    models,
    streams,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def _load_lookups(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        spark.read.parquet(options.lookups)
        if options.lookups
        else presets.lookups(spark)
    )


def _build_training_config(options: argparse.Namespace) -> training.Recipe:
    return training.Recipe(
        **{
            name: getattr(options, name)
            for name in vars(training.Recipe())
            if name in options
        }
    )


def _cohorts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build a labelled expression matrix from series-matrix and platform files."""
    cohorts_df = (
        spark.read.parquet(options.cohorts)
        if options.cohorts
        else presets.cohorts(spark)
    )
    series = FileSet(spark, options.series)
    platforms = FileSet(spark, options.platforms)
    series = series.split_evenly() if options.split_gzip else series
    return build_matrix_from_files(series, platforms, cohorts_df, options.out).read()


def _associations(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Filter downloads of the association catalogue to the significant variants."""
    return filter_downloads(
        FileSet(spark, options.downloads), options.out, options.threshold
    ).read()


def _proteins(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute scaled protein descriptors from FASTA files."""
    constants = ResidueConstants.from_lookups(_load_lookups(spark, options))
    entries_df = (
        read_protein_entries(spark, options.entries) if options.entries else None
    )
    return build_protein_table(
        FileSet(spark, options.fasta), constants, entries_df, options.out
    ).read()


def _air(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load daily air-quality files into a typed table, quarantining bad lines."""
    return (
        load_air_files(FileSet(spark, options.files), options.out)
        .groupBy("status")
        .count()
    )


def _weather(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Flatten stored weather responses, each named after its city, into a yearly table."""
    return build_weather_table(
        FileSet(spark, options.replies, FILE_STEM), options.out
    ).read()


def _environment(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge climate files, air readings and incidence files into features per city and year."""
    inputs = EnvironmentInputs(
        climate=FileSet(spark, options.climate, FILE_STEM),
        air=spark.read.parquet(options.air),
        lookups=_load_lookups(spark, options),
        incidence=FileSet(spark, options.incidence) if options.incidence else None,
        country=options.country,
    )
    return build_environment_table(inputs, options.out).read()


def _study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run or resume the pipeline that builds a study's patient matrix from its tables or raw downloads."""
    patterns = {kind: getattr(options, f"{kind}_pattern") for kind in PATTERNS}
    downloads = (
        DownloadFolder(spark, options.downloads, patterns)
        if options.downloads
        else None
    )
    return run_study(spark, options.tables, options.out, downloads)


def _study_sets(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build train and test sets from a study's tables, splitting before gene selection."""
    build_sets = (
        build_sparse_study_sets if options.sparse else build_study_training_sets
    )
    return build_sets(
        StudyTables(spark, options.tables), options.out, _build_training_config(options)
    ).read()


def _diagnoses(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build a biomarker table that is class-balanced across all diagnoses."""
    samples = diagnosed_biomarkers(StudyTables(spark, options.tables))
    return balance_classes(
        samples, "diagnosis", options.out, _build_training_config(options)
    ).read()


def _diagnose(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train a multiclass classifier on the training cohorts and predict diagnoses for the held-out samples."""
    return diagnose_held_out(
        StudyTables(spark, options.tables), options.out, _build_training_config(options)
    ).read()


def _gene_space(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run PCA on the variable genes of all cohorts and project every sample onto the components."""
    return build_gene_space(
        Measurements.of_study(StudyTables(spark, options.tables)), options.out
    ).read()


def _is_study_matrix(spark: SparkSession, directory: str) -> bool:
    return filesystem.exists(spark, f"{directory}/catalogue")


def _load_patients(spark: SparkSession, options: argparse.Namespace) -> FeatureTable:
    if _is_study_matrix(spark, options.patients):
        return (
            read_patient_matrix(spark, options.patients).features().staged("patients")
        )
    return FeatureTable.from_columns(spark.read.parquet(options.patients))


def _panel(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit a logistic model on a panel of eight features and explain its prediction for each held-out patient."""
    return build_diagnostic_panel(_load_patients(spark, options), options.out).read()


def _sets(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Split, scale and balance a patient matrix into train and test sets."""
    if options.sparse:
        if not _is_study_matrix(spark, options.patients):
            raise MissingInputError(
                f"{options.patients} is no study's patient matrix, which --sparse needs"
            )
        build_sets = (
            sparse_sets.balance_then_split
            if options.balance_first
            else sparse_sets.split_then_balance
        )
        matrix = read_patient_matrix(spark, options.patients)
        return build_sets(
            matrix.sparse_features(), options.out, _build_training_config(options)
        ).read()
    build_sets = (
        training.balance_then_split
        if options.balance_first
        else training.split_then_balance
    )
    sets = build_sets(
        _load_patients(spark, options), options.out, _build_training_config(options)
    )
    if options.csv:
        training.export_sets(spark, options.out)
    return sets.read()


def _compare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare classifiers on stored train and test sets."""
    learners = {name: training.DEFAULT_LEARNERS[name] for name in options.models}
    common_args = (
        spark,
        options.sets,
        options.out,
        learners,
        _build_training_config(options),
    )
    if sparse_sets.are_sparse(spark, options.sets):
        return sparse_sets.compare_on_stored_sets(*common_args, options.variants).read()
    return training.compare_on_stored_sets(*common_args).read()


def _logistic(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit a regularised logistic model on all features of sparse sets and classify the test patients."""
    return sparse_sets.classify_test_set(spark, options.sets, options.out).read()


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score a study's patient matrix with a stored logistic model on all variants."""
    if not _is_study_matrix(spark, options.patients):
        raise MissingInputError(f"{options.patients} is no study's patient matrix")
    matrix = read_patient_matrix(spark, options.patients)
    return sparse_sets.score_patients(
        matrix.sparse_features(), options.model, options.out
    ).read()


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export sparse sets as LIBSVM text, with a legend of the columns."""
    return sparse_sets.export_sets(spark, options.sets, options.out)


def _cutoffs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Select each feature's best cut-off and bootstrap confidence intervals for its held-out metrics by study."""
    bootstrap = Bootstrap(options.replicates, seed=options.seed)
    return build_cutoff_tests(
        _load_patients(spark, options), options.out, bootstrap
    ).read()


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Cross-validate a classifier on the training cohorts, with folds grouped by study."""
    validation = GroupedValidation(
        training.DEFAULT_LEARNERS[options.model], _build_training_config(options)
    )
    return validation.run(
        _load_patients(spark, options).in_role("train"), options.out
    ).read()


def _embed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Learn a low-dimensional embedding from the training cohorts and apply it to every patient."""
    return build_embeddings(_load_patients(spark, options), options.out).read()


def _held_out(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train on a study's training cohorts, save the model and predict the held-out cohorts."""
    return classify_held_out_cohorts(
        StudyTables(spark, options.tables), options.out
    ).read()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a study's tables and store its result."""
    return write_table(
        get_named_queries()[options.name](spark, options.tables), f"{options.out}/table"
    ).read()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``job``."""
    parser = argparse.ArgumentParser(
        prog="cohortweave",
        description="From raw study data to features and classifiers.",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job: Job, **path_options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        for option, help_text in {
            **path_options,
            "out": "folder for the outputs; a rerun replaces them",
        }.items():
            sub.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        sub.set_defaults(job=job)
        return sub

    def add_lookups_option(sub: argparse.ArgumentParser) -> None:
        sub.add_argument(
            "--lookups",
            metavar="PATH",
            help="Parquet lookups table; by default the presets",
        )

    def add_balancing_options(
        sub: argparse.ArgumentParser, default_search: str = training.Recipe.search
    ) -> None:
        sub.add_argument("--seed", type=int, default=training.Recipe.seed)
        sub.add_argument(
            "--search",
            choices=training.NEIGHBOUR_SEARCH_FACTORIES,
            default=default_search,
            help="how balancing finds neighbours",
        )

    def add_sets_options(sub: argparse.ArgumentParser):
        add_balancing_options(sub)
        sub.add_argument("--test-share", type=float, default=training.Recipe.test_share)
        format_group = sub.add_mutually_exclusive_group()
        format_group.add_argument(
            "--sparse",
            action="store_true",
            help="store only the variants that each patient carries",
        )
        return format_group

    tables_help = "folder with the study's Parquet tables"
    sub = add_command(
        "cohorts",
        _cohorts,
        series="series-matrix files",
        platforms="platform annotation files",
    )
    sub.add_argument(
        "--cohorts",
        metavar="PATH",
        help="Parquet cohorts table; by default the presets",
    )
    sub.add_argument(
        "--split-gzip",
        action="store_true",
        help="share series files of several members between tasks",
    )
    sub = add_command(
        "associations", _associations, downloads="tab-separated catalogue downloads"
    )
    sub.add_argument(
        "--threshold",
        type=float,
        default=SIGNIFICANCE_THRESHOLD,
        help="keep p-values strictly below this",
    )
    sub = add_command("proteins", _proteins, fasta="FASTA files")
    sub.add_argument(
        "--entries",
        metavar="PATH",
        help="tab-separated protein metadata with an Entry column",
    )
    add_lookups_option(sub)
    add_command("air", _air, files="daily air-quality CSV files")
    add_command("weather", _weather, replies="JSON replies")
    sub = add_command(
        "environment",
        _environment,
        climate="climate CSV files",
        air="Parquet table of daily air readings",
    )
    sub.add_argument(
        "--incidence", metavar="PATH", help="Latin-1 surveillance CSV files"
    )
    sub.add_argument("--country", default=DEFAULT_COUNTRY)
    add_lookups_option(sub)
    sub = add_command("study", _study, tables=tables_help)
    sub.add_argument(
        "--downloads", metavar="PATH", help="folder with raw files to start from"
    )
    for kind, pattern in PATTERNS.items():
        sub.add_argument(
            f"--{kind}-pattern",
            metavar="GLOB",
            default=pattern,
            help=f"by default {pattern}",
        )
    add_sets_options(add_command("study-sets", _study_sets, tables=tables_help))
    add_balancing_options(
        add_command("diagnoses", _diagnoses, tables=tables_help), "graph"
    )
    add_balancing_options(
        add_command("diagnose", _diagnose, tables=tables_help), "graph"
    )
    add_command("gene-space", _gene_space, tables=tables_help)
    patients_help = (
        "a study's patient_matrix folder, or a Parquet table with feature columns"
    )
    add_command("panel", _panel, patients=patients_help)
    sub = add_command("sets", _sets, patients=patients_help)
    sub.add_argument(
        "--balance-first",
        action="store_true",
        help="scale and balance all rows before splitting",
    )
    add_sets_options(sub).add_argument(
        "--csv", action="store_true", help="also export the sets as CSV"
    )
    sub = add_command("compare", _compare, sets="output folder of sets or study-sets")
    sub.add_argument(
        "--models",
        nargs="+",
        choices=training.DEFAULT_LEARNERS,
        default=list(training.DEFAULT_LEARNERS),
    )
    sub.add_argument(
        "--variants",
        type=int,
        default=sparse_sets.N_STRONGEST,
        help="the variants to use of sparse sets",
    )
    add_balancing_options(sub)
    add_command(
        "logistic", _logistic, sets="output folder of sets or study-sets with --sparse"
    )
    add_command(
        "score",
        _score,
        patients="a study's patient_matrix folder",
        model="output folder of logistic",
    )
    add_command(
        "export", _export, sets="output folder of sets or study-sets with --sparse"
    )
    sub = add_command("cutoffs", _cutoffs, patients=patients_help)
    sub.add_argument("--replicates", type=int, default=Bootstrap.n_replicates)
    sub.add_argument("--seed", type=int, default=Bootstrap.seed)
    sub = add_command("validate", _validate, patients=patients_help)
    sub.add_argument("--model", choices=training.DEFAULT_LEARNERS, default="boosting")
    add_balancing_options(sub, "graph")
    add_command("embed", _embed, patients=patients_help)
    add_command("held-out", _held_out, tables=tables_help)
    sub = add_command("query", _query, tables=tables_help)
    sub.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortweave").setLevel(logging.INFO)
    try:
        options.job(build_session(options.master), options).show()
    except (ForeignOutputError, MissingInputError, UnusableDataError) as error:
        raise SystemExit(f"cohortweave: {error}") from error
