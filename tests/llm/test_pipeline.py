"""The corpus pipeline on a small made-up corpus with null and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline
from starmart.sources.tables import table_path

GOOD, JUNK = "the of and river stone window letter garden winter summer paper silver".split(), "$$$ !!! CLICK WIN 4U".split()


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(" ".join(rng.choices(GOOD, k=9)).capitalize() + "." for _ in range(n // 9))


def test_every_row_is_judged_by_its_own_text(spark, tmp_path):
    rng = random.Random(5)
    item = "which of these words is the one that nobody would ever expect to see here"
    secret = "api_key = 'Zx81Kq03Lm77Pw25'"  # made up for the test
    rows = [(i, prose(i)) for i in range(40)] + [(100 + i, " ".join(rng.choices(JUNK, k=60))) for i in range(40)]
    kept = [(None, prose(1000)), (7, prose(1001)), (500, prose(1002) + " " + secret), (8, prose(1003))]
    gone = [(None, " ".join(rng.choices(JUNK, k=60))), (7, " ".join(rng.choices(JUNK, k=60))),  # low quality
            (600, prose(3)), (None, prose(4)), kept[-1],  # copies
            (8, f"{prose(1004)} {item} {prose(1005)}"), (None, f"{prose(1006)} {item}")]  # benchmark items
    docs = [(i, text, "en", "made up", len(text)) for i, text in [*rows, *kept, *gone]]
    labels = [(i, int(i < 100), 0) for i, _ in rows]
    for name, table, schema in [
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", labels, "doc_id long, quality int, toxic int"),
            ("benchmark", [(1, item)], "item_id long, text string")]:
        spark.createDataFrame(table, schema).write.parquet(table_path(str(tmp_path), name))
    left = spark.read.parquet(table_path(str(tmp_path), "documents"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    want = [*rows[:40], *((i, text.replace(secret.split("'")[1], "[secret]")) for i, text in kept)]
    masked = [(r.doc_id, r.text) for r in left.collect()]
    assert sorted(i for i, _ in masked if i is not None) == sorted(i for i, _ in want if i is not None)
    assert len(masked) == len(want) and not any("Zx81Kq03Lm77Pw25" in text for _, text in masked)
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.count() == len(want) and encoded.where("size(ids) = 0").count() == 0
