"""Access a study's raw downloads in a single directory, using glob patterns to select each kind of file."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cohortweave.errors import MissingInputError
from cohortweave.sources.lines import FILE_STEM, LEADING_ACCESSION, FileSet

# Default glob pattern for each file kind.
PATTERNS = {
    "series": "*_series_matrix.txt*",
    "platform": "*_family.soft*",
    "association": "*association*.tsv*",
    "climate": "{*.climate.csv,nasa_*.csv}",
    "air": "{*.air.csv,city_day*.csv}",
    "incidence": "*incidence*.csv",
}
OPTIONAL_KINDS = ("incidence",)


@dataclass(frozen=True)
class DownloadFolder:
    """Files under ``folder``, keyed by kind, e.g. ``downloads["series"]``. ``index`` is passed to :class:`FileSet`."""

    spark: SparkSession
    folder: str
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    index: DataFrame | None = None

    def __getitem__(self, kind: str) -> FileSet:
        subject_pattern = FILE_STEM if kind == "climate" else LEADING_ACCESSION
        return FileSet(
            self.spark, self.folder, subject_pattern, self.index, self.patterns[kind]
        )

    def require(self) -> None:
        """Raise :class:`MissingInputError` if any required patterns match no files, listing all of them."""
        required_kinds = [kind for kind in PATTERNS if kind not in OPTIONAL_KINDS]
        if unmatched := [
            self.patterns[kind] for kind in required_kinds if self[kind].is_empty()
        ]:
            raise MissingInputError(
                f"no files in {self.folder} are named {' or '.join(unmatched)}"
            )
