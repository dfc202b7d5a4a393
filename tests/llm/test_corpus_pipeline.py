"""All stages of the corpus pipeline in order, on made-up documents, labels, benchmark items and keys."""

import random

import pytest

import corpus_pipeline
from fundlens.session import written

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
KEY = "".join(random.Random(4).choices("0123456789abcdef", k=40))


def made_up_text(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeilmnorst", k=draw.randrange(3, 9))) for _ in range(words))


def run_stages(spark, folder, docs, labels):
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, made_up_text("item", 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    table, after = spark.createDataFrame(docs, DOCS), {}
    for name, stage in corpus_pipeline.STAGES:
        table = written(stage(spark, table, str(folder)), "stage")
        after[name] = table.collect()
        assert name == "encoding" or table.columns == [c.split()[0] for c in DOCS.split(", ")]
    return after


def test_each_stage_drops_its_documents_and_keeps_the_others(spark, tmp_path):
    texts = {i: made_up_text(i) for i in range(100)}
    texts |= {100 + i: made_up_text(100 + i, 30) + " zzgrumblefoul zzworst" * 8 for i in range(40)}
    labels = [(i, 1, int(i >= 100)) for i in texts]
    texts |= {200: texts[3], 201: texts[4].replace(texts[4].split()[30], "changed"), 202: made_up_text("item", 30) + " " + made_up_text(202),
              203: f'{made_up_text(203)}\ntoken = "{KEY}"\n', 204: None, 205: "", 206: "short", 207: made_up_text(207, 60_000)}
    docs = [(i, text, None, "s", None) for i, text in texts.items()]
    docs += [docs[7], (None, f'{made_up_text(300)}\ntoken = "{KEY}"\n', None, None, None), (None, None, None, None, None), (None, texts[3], None, None, None)]
    after = run_stages(spark, tmp_path, docs, labels)
    clean = [*range(100), 7, 200, 201, 202, 203, 204, 205, 206, 207, None, None, None]

    def ids(stage):
        return sorted((r.doc_id for r in after[stage]), key=str)

    def expected(*dropped):
        return sorted((i for i in clean if i not in dropped), key=str)

    assert ids("toxicity") == expected()
    assert ids("near duplicates") == expected(200, 201)
    assert ids("benchmark decontamination") == ids("secrets") == ids("encoding") == expected(200, 201, 202)
    masked = [r for r in after["secrets"] if r.text and "token = " in r.text]
    assert {r.doc_id for r in masked} == {203, None} and not any(KEY in r.text for r in masked)
    assert all(r.text == texts[r.doc_id] for r in after["secrets"] if r.doc_id not in (203, None))


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_empty_table_stays_empty(spark, tmp_path, labels):
    assert not any(run_stages(spark, tmp_path, [], labels).values())
