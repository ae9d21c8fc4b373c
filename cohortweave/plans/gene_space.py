"""Job that runs PCA on the union of all cohorts' variable genes and projects the samples onto the components."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    lit,
    posexplode,
    sort_array,
)

from cohortweave import filesystem
from cohortweave.execution import run_concurrently, stage
from cohortweave.functions.arrays import constant_array
from cohortweave.functions.matrices import to_list_array
from cohortweave.operators import expression
from cohortweave.operators.decomposition import N_COMPONENTS
from cohortweave.operators.expression import TOP_GENES, Measurements
from cohortweave.operators.ordering import number_rows
from cohortweave.operators.packing import pack
from cohortweave.operators.reshape import union_by_name
from cohortweave.operators.wide_components import WideComponents
from cohortweave.sources.reports import write_report_metrics
from cohortweave.sources.tables import WriteResult, write_table

_SAMPLE_KEY = ("dataset", "sample_id")


@dataclass(frozen=True)
class GeneSpace:
    """A PCA model: each ``gene`` with its ``mean`` and ``loadings``, and the projected means as ``origin``."""

    genes: DataFrame
    origin: list[float]

    def place(self, zscores: DataFrame) -> DataFrame:
        """Project long-format ``z`` values to centred sample ``coordinates``. Missing and unknown genes count as 0."""
        sums = [F.sum(col("z") * get("loadings", i)) for i in range(len(self.origin))]
        coordinates = array(
            *[
                coalesce(total, lit(0.0)) - offset
                for total, offset in zip(sums, self.origin)
            ]
        )
        with_loadings = zscores.join(
            self.genes.select("gene", "loadings"), "gene", "left"
        )
        return with_loadings.groupBy(*_SAMPLE_KEY).agg(
            coordinates.cast("array<double>").alias("coordinates")
        )

    def save(self, path: str) -> None:
        """Save the model, without any sample data."""
        write_table(self.genes, f"{path}/genes")
        filesystem.write_json(
            self.genes.sparkSession, f"{path}/origin.json", self.origin
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GeneSpace:
        """Load a model written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/genes"),
            filesystem.read_json(spark, f"{path}/origin.json"),
        )


def build_gene_space(
    measurements: Measurements,
    out_dir: str,
    k: int = N_COMPONENTS,
    n_genes: int = TOP_GENES,
) -> WriteResult:
    """Fit ``k`` principal components on all samples and the genes selected by any cohort, and write the loadings.

    A matrix entry is the sample's z-score if its cohort selected the gene and 0 otherwise, so cohorts need not share
    genes. The projected samples are written to ``coordinates``, and the :class:`GeneSpace` to ``model``.
    """
    levels, top_genes = expression.stage_levels(measurements, n_genes)
    spark = top_genes.sparkSession
    genes = number_rows(top_genes.select("gene").distinct(), ["gene"], "index")
    zscores = stage(
        expression.compute_packed_zscores(levels, top_genes).select(
            *_SAMPLE_KEY, "gene", "z"
        ),
        "z-values",
    )
    # Union with all samples so that those without any selected gene still get a row in the matrix.
    cells = union_by_name([zscores.join(genes.rows, "gene"), levels.samples()])
    packed = pack(
        cells.select(
            *_SAMPLE_KEY, col("index").cast("bigint"), col("z").alias("value")
        ),
        _SAMPLE_KEY,
    )
    entries = flatten(
        collect_list(
            F.filter(arrays_zip("index", "value"), lambda entry: entry["value"] != 0)
        )
    )
    by_sample = packed.repartition(*_SAMPLE_KEY).groupBy(*_SAMPLE_KEY)
    sparse_rows = stage(
        by_sample.agg(sort_array(entries).alias("entries")), "gene-rows"
    )
    pca = WideComponents.fit(sparse_rows, genes.n_rows, k)

    loadings = to_list_array(
        pca.loadings.T.ravel(), np.full(genes.n_rows, len(pca.loadings))
    )
    loadings_table = pa.table(
        {"index": np.arange(genes.n_rows), "mean": pca.centre, "loadings": loadings}
    )
    gene_loadings = genes.rows.join(
        spark.createDataFrame(loadings_table), "index"
    ).drop("index")
    GeneSpace(gene_loadings, (pca.loadings @ pca.centre).tolist()).save(
        f"{out_dir}/model"
    )
    model = GeneSpace.load(spark, f"{out_dir}/model")

    with_counts = model.genes.join(
        zscores.groupBy("gene").agg(count("z").alias("n_values")), "gene"
    )
    exploded_loadings = with_counts.select(
        "*", posexplode("loadings").alias("no", "loading")
    ).select(
        (col("no") + 1).alias("component_no"),
        "gene",
        "n_values",
        "loading",
        get(constant_array(pca.variances.tolist(), "double"), "no").alias(
            "explained_variance"
        ),
        lit(pca.total_variance).alias("total_variance"),
    )
    loadings_result, coordinates_result = run_concurrently(
        spark,
        lambda: write_table(exploded_loadings, f"{out_dir}/table"),
        lambda: write_table(model.place(cells), f"{out_dir}/coordinates"),
    )
    metrics = {
        "n_samples": coordinates_result.figures["n_rows"],
        "n_genes": genes.n_rows,
        "n_passes": pca.n_passes,
    }
    write_report_metrics(
        spark, out_dir, metrics | {"explained_variances": pca.variances.tolist()}
    )
    return loadings_result
