"""Reading the operator registry: a stored table, the published semicolon-separated file, or fetched files.

Fetched files drift: each has its own encoding, delimiter, column order and header names. Their records come
out in the shape of the stored table, ordered over all files, so everything that reads the registry reads them.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The executor-side helpers travel with the tasks, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REGISTRY_FIELDS = ("registro_operadora", "cnpj", "razao_social", "modalidade", "uf")

# The names that fetched files give each field; the first that a header has counts.
FIELD_ALIASES = {
    "registro_operadora": ("registro_ans", "reg_ans", "cd_operadora", "cd_ans", "registro", "num_registro_ans", "registro_operadora"),
    "cnpj": ("cnpj", "nu_cnpj", "cd_cnpj", "num_cnpj", "cnpj_operadora"),
    "razao_social": ("razao_social", "nm_razao_social", "nome_fantasia"),
    "modalidade": ("modalidade", "nm_modalidade", "tp_modalidade"),
    "uf": ("uf", "sg_uf", "estado", "sigla_uf"),
}
NEEDED = ("registro_operadora", "cnpj", "razao_social")


def scan_registry(registry: DataFrame) -> DataFrame:
    """Registry rows as stored (no trimming), ``seq`` = line number, which orders the file."""
    return registry.select(F.col("line_no").alias("seq"), *REGISTRY_FIELDS)


def scan_registry_file(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8") -> DataFrame:
    """The registry file as text columns with header names stripped of white space and lower-cased.

    File order is captured at the scan, before any shuffle, as
    ``seq = struct(file, block start, row id)``; it orders rows as the file does.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("inferSchema", False)
        .csv(path)
    )
    renamed = raw.toDF(*[c.strip().lstrip("﻿").strip().lower() for c in raw.columns])
    seq = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return renamed.withColumn("seq", seq)


def skipped_files(staged: DataFrame) -> DataFrame:
    """``file_id, file_url, missing``: the files that give no records, with the fields that their header lacks."""
    missing = F.array_compact(F.array(*[F.when(F.col(f"at.{field}").isNull(), F.lit(field)) for field in NEEDED]))
    found = staged.filter("chunk_no = 0").select("file_id", "file_url", F.when(F.col("delimiter").isNull(), F.array(*map(F.lit, NEEDED))).otherwise(missing).alias("missing"))
    return found.filter(F.size("missing") > 0)
