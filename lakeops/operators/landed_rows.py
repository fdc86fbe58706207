"""Typed rows from landed text files, and the lines that can't be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

HEADER = "id;valor;descrição;ts"


def landed_lines(files: DataFrame) -> DataFrame:
    """Every filled line after the header of completely written, visible files.

    ``reason`` says why a line can't be read: ``header`` (of its file; then the first line
    is there too), ``fields``, ``id``, ``valor`` or ``ts``; null for good ones.
    """
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), "^\ufeff", "")
    lines = (files
             .where((F.octet_length("content") == F.col("length"))
                    & ~F.element_at(F.split("path", "/"), -1).rlike("^[._]"))
             .select("path", F.split(text, "\r?\n").alias("lines"))
             .select("path", (F.col("lines")[0] == HEADER).alias("known"),
                     F.posexplode("lines").alias("at", "line"))
             .where("line != '' and not (known and at = 0)"))
    part = F.split("line", ";", -1)

    def typed(position: int, pattern: str, kind: str):
        value = F.get(part, F.lit(position))
        return F.when(value.rlike(pattern), value).try_cast(kind)

    def wrong(position: int, name: str):
        return (F.get(part, F.lit(position)) != "") & F.col(name).isNull()

    rows = lines.select(
        "path", (F.col("at") + 1).cast("bigint").alias("line_no"), "line", "known",
        typed(0, r"^[+-]?[0-9]+$", "bigint").alias("id"),
        typed(1, r"^[+-]?[0-9]+(\.[0-9]{1,2})?$", "decimal(18,2)").alias("valor"),
        F.nullif(F.get(part, F.lit(2)), F.lit("")).alias("descricao"),
        typed(3, r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$", "timestamp").alias("ts"))
    reason = (F.when(~F.col("known"), "header").when(F.size(part) != 4, "fields")
              .when(wrong(0, "id"), "id").when(wrong(1, "valor"), "valor")
              .when(wrong(3, "ts"), "ts"))
    return rows.withColumn("reason", reason).drop("known")
