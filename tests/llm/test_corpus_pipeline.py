"""Every stage of the corpus pipeline over small made-up documents with odd rows."""

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, times int, template string, size int, taken int, lang_pred string"


def documents(spark, rows):
    data = [(i, t, "ab"[n % 2] if n % 3 else None, None if n % 4 == 0 else f"s{n % 2}", len(t or ""), n, "t", n, n, "l") for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(data, COLUMNS)


LONG = " ".join(f"word{i}" for i in range(80))
ODD = [(1, LONG), (1, "another text under the same id"), (1, LONG), (None, None), (None, "no id at all"), (2, ""), (3, "12 34"), (4, LONG.replace(" ", "  ")), (5, LONG + " more"), (6, "é" * 30_000)]


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage(spark, name, stage, rows):
    docs = documents(spark, rows)
    found = stage(spark, docs, "")
    if name != "pack":
        assert found.columns == docs.columns
    kept = {(r.doc_id, r.text) for r in found.collect()} if name in ("language", "exact copies", "near copies") else None
    if name == "language":
        assert kept == {(i, t) for i, t in rows if any(c.isalpha() for c in t or "")}
    elif name == "exact copies":
        assert kept == {(i, t) for i, t in rows if (i, t) not in ((1, LONG), (None, None))}
    elif name == "near copies":
        assert kept == {(i, t) for i, t in rows if i not in (4, 5)}
    else:
        assert found.count() >= len(rows) - 3
