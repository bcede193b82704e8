"""The stages from raw documents to token ids, on small made-up tables with columns of every name the stages use."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import byte_bpe, language_id, pseudonyms, queries, simhash
from test_plans import plan_of

EXTRA = ["digest", "toxicity", "found", "given", "row", "replaced", "times", "size", "draw"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    plain = "a calm made-up sentence about gardens and rivers number {} with its own words w{} x{} y{}"
    texts = [plain.format(*[i] * 4) for i in range(60)] + ["you vile rotten brute, vile brute {}".format(i) for i in range(20)]
    texts += [texts[0]] * 3 + [None, "", "write to ann@example.org about the garden of number 5"]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, *["own"] * len(EXTRA)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in EXTRA)
    spark.createDataFrame(rows, schema).write.parquet(folder + "/documents.parquet")
    labels = [(i, 1, int(60 <= i < 80)) for i in range(80) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    return folder


def _all_own(found):
    return found.where(" AND ".join(f"`{c}` = 'own'" for c in EXTRA)).count() == found.count()


def test_each_stage_does_its_work_and_keeps_other_columns(spark, tables):
    docs = spark.read.parquet(tables + "/documents.parquet")
    calm = corpus_pipeline.drop_toxic(spark, docs, tables)
    assert {r.doc_id for r in calm.collect()} == set(range(docs.count())) - set(range(60, 80))
    single = corpus_pipeline.drop_near_duplicates(spark, calm, tables)
    ids = {r.doc_id for r in single.collect()}
    assert 0 in ids and not ids & {80, 81, 82}
    private = corpus_pipeline.replace_personal_data(spark, single, tables)
    assert private.where(F.col("text").contains("ann@example.org")).count() == 0
    assert private.where(F.col("text").contains("about the garden")).count() == 1
    mixed = corpus_pipeline.mix_sources(spark, private, tables)
    assert 0 < max(Counter(r.doc_id for r in mixed.collect()).values()) <= 2
    for found in (calm, single, private, mixed):
        assert found.columns == docs.columns and _all_own(found)


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs the tokenizer files")
def test_the_whole_chain_ends_in_token_ids(spark, tables):
    ranks = byte_bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    found = byte_bpe.decode(corpus_pipeline.run(spark, tables), ranks).collect()
    assert found and all(b"brute" not in r.decoded and b"ann@" not in r.decoded for r in found)


def test_counts_of_pseudonyms_replace_a_column_of_that_name(spark):
    docs = spark.createDataFrame([(1, "mail ann@example.org", "own", "old")], "doc_id long, text string, found string, N string")
    row = pseudonyms.pseudonymise(docs, "key", count="n").first()
    assert row.asDict().keys() == {"doc_id", "text", "found", "n"} and (row.found, row.n) == ("own", 1)


def test_signs_that_are_no_letters_have_no_language(spark):
    found = language_id.Identifier({"en": b"the house and the garden", "de": b"das haus und der garten"})
    assert [found.identify(t)[0] for t in ("½", "²³ ¾", "12 !", "")] == ["und"] * 4
    assert found.identify("the ½ garden")[0] == "en"


def test_near_duplicate_stage_does_not_broadcast_its_lookups(spark, monkeypatch):
    plans, components = [], simhash.components
    monkeypatch.setattr(simhash, "components", lambda links: plans.append(plan_of(links)) or components(links))
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(9)], "doc_id long, text string")
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 9
    assert len(plans) == 1 and "sought" in plans[0].split("SortMergeJoin", 1)[1].splitlines()[0]
