"""Default reference tables for a tuberculosis study of three public blood-expression series and five Indian cities.

They match the schemas of a study's ``cohorts`` and ``lookups`` tables, and the CLI falls back to them when no others
are provided. No operator depends on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortweave.sources.tables import SCHEMAS, create_local_df

# Series ID -> (platform, cohort role, characteristic that holds the label, label-to-diagnosis mapping).
COHORTS = {
    "GSE37250": (
        "GPL10558",
        "train",
        "disease state",
        {
            "active tuberculosis": "TB",
            "latent tb infection": "LTBI",
            "other disease": "Control",
        },
    ),
    "GSE19435": (
        "GPL6947",
        "validation",
        "illness",
        {"ptb": "TB", "control": "Control"},
    ),
    "GSE83456": (
        "GPL10558",
        "train",
        "disease state",
        {"ptb": "TB", "eptb": "TB", "hc": "Control", "sarcoid": "Other"},
    ),
}

# Canonical city name -> its spellings in air quality readings and its climate file name stems.
CITY_ALIASES = {
    "Delhi": ("delhi", "nasa_delhi"),
    "Mumbai": ("mumbai", "nasa_mumbai"),
    "Patna": ("patna", "nasa_patna"),
    "Bengaluru": ("bengaluru", "bangalore", "nasa_bangalore"),
    "Chennai": ("chennai", "nasa_chennai"),
}

# Member genes of three immune pathways.
GENE_SETS = {
    "interferon_response": ["IFIT1", "IFIT3", "OAS1", "MX1", "STAT1", "IRF1", "IRF7"],
    "inflammatory_response": ["IL6", "TNF", "IL1B", "IL8", "IL10", "CXCL10"],
    "neutrophil_activation": ["ELANE", "MPO", "LCN2", "AZU1", "CTSG"],
}

# Average masses of the free amino acids, Kyte-Doolittle hydropathy, and pK values from Bjellqvist et al.
# These are commonly quoted values that have not been checked against the papers. The 400 dipeptide weights of the
# instability index are not included: supply them as ``pair_weight`` lookups.
RESIDUE_CONSTANTS = {
    "mass": {
        "A": 89.0932,
        "C": 121.1582,
        "D": 133.1027,
        "E": 147.1293,
        "F": 165.1891,
        "G": 75.0666,
        "H": 155.1546,
        "I": 131.1729,
        "K": 146.1876,
        "L": 131.1729,
        "M": 149.2113,
        "N": 132.1179,
        "P": 115.1305,
        "Q": 146.1445,
        "R": 174.2010,
        "S": 105.0926,
        "T": 119.1192,
        "V": 117.1463,
        "W": 204.2252,
        "Y": 181.1885,
    },
    "hydropathy": {
        "A": 1.8,
        "C": 2.5,
        "D": -3.5,
        "E": -3.5,
        "F": 2.8,
        "G": -0.4,
        "H": -3.2,
        "I": 4.5,
        "K": -3.9,
        "L": 3.8,
        "M": 1.9,
        "N": -3.5,
        "P": -1.6,
        "Q": -3.5,
        "R": -4.5,
        "S": -0.8,
        "T": -0.7,
        "V": 4.2,
        "W": -0.9,
        "Y": -1.3,
    },
    "pk_positive": {"K": 10.0, "R": 12.0, "H": 5.98},
    "pk_negative": {"D": 4.05, "E": 4.45, "C": 9.0, "Y": 10.0},
    "pk_first": {
        "A": 7.59,
        "M": 7.0,
        "S": 6.93,
        "P": 8.36,
        "T": 6.82,
        "V": 7.44,
        "E": 7.7,
    },
    "pk_last": {"D": 4.55, "E": 4.75},
}


def cohorts(spark: SparkSession) -> DataFrame:
    """Return ``COHORTS`` as a ``cohorts`` table with null release dates."""
    rows = [
        (dataset, platform, role, label_field, list(label_mapping.items()), None)
        for dataset, (platform, role, label_field, label_mapping) in COHORTS.items()
    ]
    return create_local_df(spark, rows, SCHEMAS["cohorts"])


def lookups(spark: SparkSession) -> DataFrame:
    """Return the city aliases, gene sets and residue constants as a ``lookups`` table."""
    rows = [
        *(
            ("city_alias", alias, city, None, None)
            for city, aliases in CITY_ALIASES.items()
            for alias in aliases
        ),
        *(("gene_set", name, None, genes, None) for name, genes in GENE_SETS.items()),
        *(
            (kind, residue, None, None, value)
            for kind, constants in RESIDUE_CONSTANTS.items()
            for residue, value in constants.items()
        ),
    ]
    return create_local_df(spark, rows, SCHEMAS["lookups"])
