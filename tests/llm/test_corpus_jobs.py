"""The corpus jobs against plain versions of themselves, with odd rows. All texts are made up."""

import hashlib
import os
import random
import re
import struct

import numpy as np
import pytest
import sentencepiece
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import (
    byte_bpe,
    components,
    language_id,
    mixing,
    neighbours,
    permutation_index,
    phrase_fingerprints,
    pseudonyms,
    recurrent_lm,
    simhash,
    token_counts,
    toxicity,
)
from ledgerline.llm.tables import keep
from test_plans import plan_of

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
LONG = "word and more " * 30_000
ODD_TEXTS = [None, "", " \n\t", "a", "Hello world, it's me.", "Hello world, it's me.", "漢字 é x 🙂", "x" * 3000, LONG]


def docs(spark, texts, **extra):
    """Documents with columns that have the names of new ones."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 == 0 else f"s{i % 3}", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens string")


def test_bpe_gives_the_ids_of_the_reference_library_and_decodes_them(spark):
    ranks = byte_bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("ab c'sdé漢\n  01aaa½\x85") for _ in range(40)) for _ in range(300)]
    found = byte_bpe.decode(byte_bpe.encode(docs(spark, texts), ranks), ranks).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = list(struct.unpack(f"<{row.n_tokens}I", row.token_ids))
        assert ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_merges_that_come_up_late_go_first():
    # Here "abcd" ranks before "bcd", which is formed first: the replay must turn back within the word.
    ranks = {bytes([i]): i for i in range(256)} | {b"cd": 256, b"xabcd": 257, b"bcd": 258, b"abcd": 259, b"xa": 260}
    library = tiktoken.Encoding("own", pat_str=r".+", mergeable_ranks=ranks, special_tokens={})
    words = ["xabcdxabcd", "abcdbcd", "xabcdbcdxa", "cdcdcd"]
    for word, ids in zip(words, byte_bpe.MergeReplay(ranks).encode([w.encode() for w in words])):
        if word.encode() not in ranks:
            assert list(np.frombuffer(ids, "<u4")) == library.encode_ordinary(word)


def test_token_counts_of_chunks_equal_those_of_whole_texts(spark):
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ODD_TEXTS + ["ab" * 2000 + " " * 900 + "é" * 300, "  x  " * 600, "<s>" * 500]
    found = token_counts.count_tokens(docs(spark, texts), model, chunk_chars=300, overlap_chars=5).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(whole.encode(t or "")) for i, t in enumerate(texts)}


def test_nearest_neighbours_reach_the_recall_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((3000, 16))
    x[7] = x[8]
    rows = [(i, v.tolist(), "own") for i, v in enumerate(x)]
    rows += [(5000, None, ""), (5001, [], ""), (5002, [0.0] * 16, ""), (5003, [float("nan")] * 16, ""), (5004, [1.0], ""),
             (None, [1.0] * 16, ""), (5005, [None] * 16, ""), rows[9]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    found = permutation_index.nearest(table, table.where("vec_id % 100 = 0 or vec_id in (7, 5002)")).collect()
    right = 0
    for query in {r.query_id for r in found}:
        distance = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert all(abs(r.distance - distance[r.vec_id]) < 1e-9 for r in mine)
        right += len({r.vec_id for r in mine} & set(np.argsort(distance)[:10].tolist()))
    assert len({r.query_id for r in found}) == 31 and right >= 0.9 * 310
    assert permutation_index.nearest(table.limit(0), table).count() == 0
    assert permutation_index.nearest(table.where("vec_id < 4"), table.where("vec_id = 0")).count() == 3


@pytest.mark.parametrize("value, form", [
    ("4111 1111 1111 1111", r"\d{4} \d{4} \d{4} \d{4}"), ("4111111111111111", r"\d{16}"), ("192.168.1.20", r"\d+\.\d+\.\d+\.\d+"),
    ("1985-02-28", r"\d{4}-\d\d-\d\d"), ("28.02.1985", r"\d\d\.\d\d\.\d{4}"), ("123-45-6789", r"\d{3}-\d\d-\d{4}"),
    ("+1 (171) 555-2028", r"\+1 \(\d{3}\) \d{3}-\d{4}"), ("Jane.05@mail.example.com", r"[A-Z][a-z]{3}\.\d\d@[a-z]{4}\.[a-z]{7}\.com"),
    ("GB82 WEST 1234 5698 7654 32", r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d"),
])
def test_pseudonyms_keep_the_format_and_stay_linked(spark, value, form):
    rows = docs(spark, [f"see {value}, or {value}.", f"again {value}"])
    first, second = (r.text for r in pseudonyms.pseudonymise(rows, "key").orderBy("doc_id").collect())
    given = re.fullmatch(r"see (.*), or (.*)\.", first)
    assert given[1] == given[2] == second.removeprefix("again ") != value
    assert re.fullmatch(form, given[1])
    # A pseudonym is a valid value itself, so it is found and replaced in turn.
    assert pseudonyms.pseudonymise(docs(spark, [given[1]]), "key", count="n").first().n == 1


@pytest.mark.parametrize("value, after", [
    ("ES91 2100 0418 4502 0005 1332", " BIC CAIXESBB"), ("BE68 5390 0754 7034", " 2024 EUR"), ("DE89370400440532013000", " BIC")])
def test_ibans_end_where_their_country_says(spark, value, after):
    # Published sample numbers, in made-up sentences.
    found = pseudonyms.pseudonymise(docs(spark, [f"to {value}{after}", f"to {value}."]), "key", count="n").orderBy("doc_id").collect()
    assert [r.n for r in found] == [1, 1] and value not in found[0].text
    assert found[0].text.removesuffix(after) == found[1].text.removesuffix(".")


@pytest.mark.parametrize("value, form", [
    ("иван@почта.рф", "[а-я]{4}@[а-я]{5}\\.рф"), ("éàèùßÿő@çñöü.fr", "[^\\W\\d_]{7}@[^\\W\\d_]{4}\\.fr"), ("张伟明@例子网.中国", "[一-鿿]{3}@[一-鿿]{3}\\.中国")])
def test_addresses_in_other_scripts_are_replaced(spark, value, form):
    # Made-up addresses.
    texts = [f"to {value} now", f"to {value.upper()} now" if "ß" not in value else ""]
    found = pseudonyms.pseudonymise(docs(spark, texts), "key", count="n").orderBy("doc_id").collect()
    given = found[0].text.removeprefix("to ").removesuffix(" now")
    assert found[0].n == 1 and re.fullmatch(form, given)
    assert sum(a == b for a, b in zip(value.split(".")[0], given)) <= 2
    assert not texts[1] or found[1].text.lower() == found[0].text


def test_values_that_fail_their_check_and_other_texts_stay(spark):
    texts = ODD_TEXTS + ["4111111111111112", "999.1.1.1", "2023-02-30", "000-12-3456", "1.2.3.4.5", "token 12345"]
    found = pseudonyms.pseudonymise(docs(spark, texts), "key").orderBy("doc_id").collect()
    assert [r.text for r in found] == texts
    assert [r.n_tokens for r in found] == ["own"] * len(texts)


def test_number_permutation_is_one_to_one(spark):
    numbers = spark.range(35).select(pseudonyms.permute_number(F.col("id"), 5, 7, "k").alias("p")).collect()
    assert sorted(r.p for r in numbers) == list(range(35))


def _prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_toxic_spans_are_found_in_unseen_documents(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    bad = ["zorkle", "zorklish", "zorkler"]

    def text(toxic):
        words = [rng.choice(plain) for _ in range(60)]
        for _ in range(2 * toxic):
            words[rng.randrange(60)] = rng.choice(bad)
        return " ".join(words)

    texts = [text(i % 4 == 0) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(1, None)], "doc_id long, toxic int")
    table = docs(spark, texts + ODD_TEXTS)
    field = toxicity.train(table, labels)
    found = {r.doc_id: r for r in toxicity.score(table, field).collect()}
    assert all((found[i].toxicity >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert all("zork" in texts[i][s.begin:s.end] for i in range(300, 400) for s in found[i].toxic_spans)
    assert all(found[i].toxicity < 0.7 for i in range(400, 400 + len(ODD_TEXTS)))
    nothing = toxicity.train(table, labels.where("toxic = 0"))
    assert toxicity.score(table, nothing).where("toxicity >= 0.7").count() == 0


def test_marginals_equal_the_sum_over_all_paths():
    odds, step = np.array([[0.5], [3.0], [0.2], [1.5]]), np.array([[2.0, 0.5], [0.7, 1.5]])
    total = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.prod([odds[i, 0] if s else 1.0 for i, s in enumerate(path)])
        weight *= np.prod([step[a, b] for a, b in zip(path, path[1:])])
        for i, s in enumerate(path):
            total[i, s] += weight
    forward, backward = toxicity.marginals(odds, step)
    assert np.allclose((forward * backward)[:, 0], total[:, 1] / total[:, 0])


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    tongues = {"en": "the and that with have this from they would there".split(), "de": "der und nicht eine sich auch nach wird einer über".split()}
    rows = [(i, _prose(rng, tongues[lang], 40), lang) for i in range(60) for lang in [("en", "de")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    dictionaries = language_id.learn(table.where("doc_id < 40"))
    assert language_id.identify(table, dictionaries).where("doc_id >= 40 and lang_pred = lang").count() == 20
    odd = language_id.identify(docs(spark, [None, "", "12 !", LONG]), dictionaries).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd][:3] == ["und"] * 3 and odd[3].lang_pred in tongues
    assert language_id.identify(table, language_id.learn(table.limit(0))).first().lang_pred == "und"


def plain_simhash(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowded", [1024, 1])
def test_similar_fingerprints_are_found_whole(spark, crowded):
    rng = random.Random(6)
    values = {0, 1, 1 << 63}
    for _ in range(60):
        base = rng.getrandbits(64)
        values.update([base, base ^ 1 << rng.randrange(64), base ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)])
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for bits in (0, 1, 2, 3):
        found = {frozenset(r) for r in simhash.similar(table, bits, crowded).collect()}
        assert found == {frozenset((a, b)) for a in signed for b in signed
                         if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}


def test_looked_up_fingerprints_are_never_broadcast(spark):
    table = keep(spark.range(50).select(F.xxhash64("id").alias("fingerprint")), "fingerprints")
    plan = plan_of(simhash.similar(table))
    # A small table, but dozens of values to look up for each of its rows, thousands for crowded ones.
    assert re.search(r"SortMergeJoin.*sought", plan) and re.search(r"SortMergeJoin[^\n]*\[b#", plan)


def test_near_duplicates_are_grouped(spark):
    texts = ODD_TEXTS + ["A b c d e", "a B c  d\ne", "İ K"]
    found = simhash.near_duplicates(docs(spark, texts)).orderBy("doc_id").collect()
    marks = [plain_simhash(t) for t in texts]
    assert [r.fingerprint & (1 << 64) - 1 for r in found] == marks
    assert [r.component_id for r in found][:3] == [0, 0, 0] and found[5].component_id == 4
    assert found[len(ODD_TEXTS) + 1].component_id == len(ODD_TEXTS)
    assert simhash.near_duplicates(docs(spark, texts).limit(0)).count() == 0


def test_different_texts_that_share_an_id_both_stay(spark):
    rows = [(1, "one two three four"), (1, "five six seven eight"), (2, "one two three four"), (1, "one two three four"), (None, "x")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[4]], key=str)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)}


def test_fingerprints_depend_on_the_text_alone_and_show_shared_passages(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(2000)) for _ in range(20)]
    edited = [t[:1000] + texts[i - 1][:1000] for i, t in enumerate(texts)]
    alone = [phrase_fingerprints.fingerprints([t])[0] for t in texts]
    assert phrase_fingerprints.fingerprints(texts) == alone
    table = spark.createDataFrame(list(zip(alone, phrase_fingerprints.fingerprints(edited), alone[1:] + alone[:1])), "a string, b string, c string")
    near = table.select(phrase_fingerprints.likeness(F.col("a"), F.col("b")).alias("edited"), phrase_fingerprints.likeness(F.col("a"), F.col("c")).alias("other")).collect()
    assert all(r.edited > 0.15 > r.other for r in near)
    odd = phrase_fingerprints.add_fingerprint(docs(spark, ODD_TEXTS)).orderBy("doc_id").collect()
    assert odd[0].fingerprint == odd[1].fingerprint == "0" * 256 and odd[4].fingerprint == odd[5].fingerprint != odd[3].fingerprint


@pytest.mark.parametrize("ids", [[], [5], list(range(50)), [1, 100, 10**12, -4, 7]])
def test_next_row_goes_round(spark, ids):
    table = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    found = {r.doc_id: r.following for r in neighbours.with_next(table, "doc_id", {"text": "following"}, 4).collect()}
    order = sorted(ids)
    assert found == {i: f"t{order[(k + 1) % len(order)]}" for k, i in enumerate(order)}


def test_mix_fills_the_sources_and_keeps_the_cap(spark):
    rng = random.Random(8)
    rows = [(i, " ".join("w" * rng.randint(1, 200)), rng.choice(["a"] * 6 + ["b", "c", None])) for i in range(900)]
    table = spark.createDataFrame(rows + [(900, None, "a"), (901, "", "d")], "doc_id long, text string, source string")
    found = mixing.mix_counts(table, [3.0, 1.0, 2.0], 1.5, 2.0).collect()
    total = sum(r.size for r in found)
    sums, taken = {}, {}
    for r in found:
        source = next(s for i, _, s in rows + [(900, "", "a"), (901, "", "d")] if i == r.doc_id)
        sums[source], taken[source] = (r.source_size, r.target), taken.get(source, 0) + r.taken
        assert 0 <= r.taken <= 2 * r.size
    assert all(t <= 2 * s + 1e-6 for s, t in sums.values())
    assert abs(sum(t for _, t in sums.values()) - 1.5 * total) < 1
    assert all(abs(taken[s] - t) <= 200 for s, (_, t) in sums.items())
    mixed = mixing.mix(table, [3.0, 1.0, 2.0], 1.5, 2.0)
    assert mixed.columns == table.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())
    assert mixing.mix(table.limit(0), [1.0]).count() == 0


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(9)
    tongues = [["x" + str(i) for i in range(40)], ["y" + str(i) for i in range(40)]]
    table = docs(spark, [_prose(rng, tongues[i % 2], 40) for i in range(600)] + ODD_TEXTS)
    model, rest = recurrent_lm.learn(table.where("doc_id < 500"))
    found = {r.doc_id: r for r in recurrent_lm.score(table, model, rest).collect()}
    assert sum(found[i].score > found[i].base_score for i in range(500, 600)) > 90
    assert found[600].n_tokens == found[601].n_tokens == 1 and found[600].score == pytest.approx(found[601].score)
    count, seen = 500 * 41, {w: 0 for t in tongues for w in t}
    for r in table.where("doc_id < 500").collect():
        for w in r.text.split():
            seen[w] += 1
    base = sum(np.log10(((500 if w is None else seen[w]) + 0.5) / (count + 0.5 * (len(seen) + 2)))
               for w in [*table.where("doc_id = 510").first().text.split(), None])
    assert found[510].base_score == pytest.approx(base) and found[510].train_tokens == count


@pytest.mark.parametrize("learner_words", [recurrent_lm.LEARNER_WORDS, 10_000])
def test_language_model_learns_word_order_from_long_texts(spark, monkeypatch, learner_words):
    monkeypatch.setattr(recurrent_lm, "LEARNER_WORDS", learner_words)
    circle = " ".join(f"w{i}" for i in range(20)) + " "
    table = docs(spark, [circle * 400] * 20 + [circle * 5])
    model, rest = recurrent_lm.learn(table.where("doc_id < 20"))
    found = recurrent_lm.score(table.where("doc_id = 20"), model, rest).first()
    assert found.score > 0.5 * found.base_score


def test_slopes_of_the_network_match_differences():
    network = recurrent_lm.Network(1024, seed=1)
    states = np.random.default_rng(1).standard_normal((6, recurrent_lm.HIDDEN)).astype(np.float32)
    following = np.array([0, 5, 40, 1030, 1071, 1000])
    slopes = {k: np.zeros_like(v) for k, v in network.weights.items()}
    before, back = network.log_likelihood(states, following, slopes)
    moved = states.copy()
    moved[:, 3] += 1e-2
    change = (network.log_likelihood(moved, following) - before) / 1e-2
    assert np.allclose(change, back[:, 3], atol=5e-3)


def test_digest_of_ids_is_that_of_little_endian_integers():
    assert hashlib.sha256(np.array([1, 256], "<u4").tobytes()).digest() == hashlib.sha256(b"\1\0\0\0\0\1\0\0").digest()
