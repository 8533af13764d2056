"""Notification lines out of delivered ``;``-separated files that are held whole, one per row.

A field has no double quote, or is enclosed in quotes, with inner quotes
doubled.  What cannot be read is set aside with its reason: a whole file when
its header breaks the quote rule or lacks or repeats a used column, a line when
it breaks the quote rule or has more fields than the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.vocabulary import FILE_COL, RECEIVED_COL, USED_COLS

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^";]*+)'
_LINE = rf"\A{_FIELD}(?:;{_FIELD})*+\z"


def _fields(line: Column) -> Column:
    """The fields of a line that keeps the quote rule, without their quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(f";({_FIELD})"), F.lit(1))
    return F.transform(found, lambda f: F.when(
        f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def read_lines(files: DataFrame, text_col: str = "conteudo") -> DataFrame:
    """(arquivo, recebido_em, posicao, texto, motivo, used columns) of every line after the header.

    ``motivo`` is null for lines that can be read.  A file set aside whole is
    one row without ``posicao`` and ``texto``.  Lines of spaces and tabs are
    skipped; ``posicao`` counts the others from 1, the header included.
    """
    text = F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("\r\n"), F.lit("\n"))
    lines = files.select(FILE_COL, RECEIVED_COL,
                         F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t]")).alias("lines"))
    headed = lines.withColumn("header", F.coalesce(F.get("lines", F.lit(0)), F.lit("")))
    headed = headed.withColumn("names", F.transform(_fields(F.col("header")), F.lower))
    once = F.lit(True)
    for name in USED_COLS:
        once = once & (F.size("names") - F.size(F.array_remove("names", name.lower())) == 1)
    headed = headed.withColumn("fault", F.when(~F.col("header").rlike(_LINE), "header: quotes").when(
        ~once, "header: columns"))

    rest = F.when(F.col("fault").isNull(), F.col("lines")).otherwise(F.array(F.lit(None).cast("string")))
    each = headed.select(FILE_COL, RECEIVED_COL, "names", "fault", F.posexplode(rest).alias("at", "texto"))
    each = each.where("fault is not null or at > 0").withColumn(
        "fields", F.when(F.col("texto").rlike(_LINE), _fields(F.col("texto"))))
    reason = F.coalesce("fault", F.when(F.col("fields").isNull(), "line: quotes").when(
        F.size("fields") > F.size("names"), "line: too many fields"))
    return each.select(
        FILE_COL, RECEIVED_COL, F.when(F.col("fault").isNull(), F.col("at") + 1).alias("posicao"), "texto",
        reason.alias("motivo"),
        *[F.get("fields", (F.array_position("names", name.lower()) - 1).cast("int")).alias(name)
          for name in USED_COLS])
