"""Delivered files held as text: quotes, column order, missing fields, and what is set aside."""

import datetime as dt

from casemart.sources.delivered_files import read_lines
from casemart.vocabulary import USED_COLS

ARRIVED = dt.datetime(2021, 5, 1)


def read(spark, **files):
    rows = [(name, ARRIVED, text) for name, text in files.items()]
    out = read_lines(spark.createDataFrame(rows, "arquivo string, recebido_em timestamp, conteudo string")).collect()
    return sorted(out, key=lambda r: (r["arquivo"], r["posicao"] or 0))


def test_lines_are_read_by_name_whatever_their_order_and_quotes(spark):
    # Made-up lines, some of them broken on purpose.
    names = ["Bairro"] + [c.upper() for c in reversed(USED_COLS)]
    values = [f"v{i}" for i in range(len(USED_COLS))]
    text = "\r\n".join([
        " \t", ";".join(names), ";".join(['"a;""b"""'] + values), "", ";".join(["x"] + values[:3]),
        ";".join(["x"] + values + ["more"]), ";".join(['x"y'] + values),
        ";".join(f'"{v}"' for v in ["x"] + values), ""])
    got = read(spark, a=text)
    assert [(r["posicao"], r["motivo"]) for r in got] == [
        (2, None), (3, None), (4, "line: too many fields"), (5, "line: quotes"), (6, None)]
    for r in (got[0], got[4]):
        assert [r[c] for c in reversed(USED_COLS)] == values
    assert [got[1][c] for c in reversed(USED_COLS)] == values[:3] + [None] * (len(USED_COLS) - 3)


def test_files_without_a_usable_header_are_set_aside_whole(spark):
    good = ";".join(USED_COLS)
    got = read(spark, broken='"' + good + "\n1", empty="", missing=";".join(USED_COLS[1:]) + "\n1\n2", none=None,
               only_header=good, twice=good + ";" + USED_COLS[0].lower() + "\n1")
    assert [(r["arquivo"], r["posicao"], r["motivo"]) for r in got] == [
        ("broken", None, "header: quotes"), ("empty", None, "header: columns"), ("missing", None, "header: columns"),
        ("none", None, "header: columns"), ("twice", None, "header: columns")]


def test_long_fields_do_not_exhaust_the_stack(spark):
    field = '"' + 'a""' * 50_000 + '"'
    got = read(spark, a=";".join(USED_COLS) + "\n" + field + ";" * 11)
    assert got[0]["motivo"] is None and len(got[0][USED_COLS[0]]) == 100_000
