"""Duplicates, learned models and the tokenizer against brute force, held-out rows and round trips.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest

from cartwise.llm.components import connected_components
from cartwise.llm.embedding_links import link_embeddings
from cartwise.llm.language_id import identify_language, learn_languages
from cartwise.llm.sentence_pieces import Pieces, decode_pieces, encode_text
from cartwise.llm.simhash import keep_first_copies, link_fingerprints, near_duplicates, simhash
from cartwise.llm.suffix_tree_lm import context_counts, grow_tree, score_texts, word_counts
from cartwise.llm.toxicity import learn_toxicity, score_toxicity


def plain_components(nodes, linked):
    """Smallest node that each reaches; ``linked`` says which pairs link."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if least[b] < least[a] and linked(a, b):
                    least[a], changed = least[b], True
    return least


def words(rng, n, stems):
    return " ".join("".join(rng.choices(stems, k=rng.randint(1, 3))) for _ in range(n))


# Components and fingerprints ---------------------------------------------------

def test_components_of_chains_stars_and_noise(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (3, None), (41, 90), (90, 41)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}, 90: 41}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0


def test_simhash_counts_bits_over_all_shingles():
    from xxhash import xxh64_intdigest
    text = "The quick\tbrown  fox Ünd the QUICK brown fox"
    parts = text.encode().lower().split()
    hashes = [xxh64_intdigest(b" ".join(parts[i:i + 3]), 42) for i in range(len(parts) - 2)]
    assert simhash(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(None) == simhash(" \n") == 0
    assert simhash("Two words") == xxh64_intdigest(b"two words", 42)


@pytest.mark.parametrize("crowded", [0, 3, 1000])
def test_links_connect_what_all_close_pairs_would(spark, crowded):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(25)]
    for v in values[:15]:  # neighbours at one to four bits, and theirs
        for n in (1, 2, 3, 4):
            near = v
            for b in rng.sample(range(64), n):
                near ^= 1 << b
            values.append(near)
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    links = link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), 2, crowded)
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    truth = plain_components(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {v: found.get(v, v) for v in signed} == truth


def test_near_duplicates_of_odd_rows(spark):
    long = words(random.Random(1), 400, ["ka", "ro", "mi", "tu", "sel"])
    rows = [(5, long), (3, long + " end"), (9, None), (8, ""), (2, "x y"), (2, "x y"), (None, "x y"), (7, long)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id bigint, text string, fingerprint string")
    groups = {(r.doc_id, r.text): r.component_id for r in near_duplicates(docs).collect()}
    truth = {a: min(b[0] for b in rows if b[0] and (simhash(a[1]) ^ simhash(b[1])).bit_count() <= 2) for a in rows}
    assert groups == truth
    kept = keep_first_copies(docs.select("doc_id", "text"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*truth.values()})
    assert near_duplicates(docs.limit(0)).count() == 0


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    rows = [(i, [float(x) for x in np.float32(centres[i % 30] + rng.normal(size=16) * 0.12)], i % 3 % 2) for i in range(400)]
    rows += [(1000 + i, rows[0][1], rows[0][2]) for i in range(3)]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [None] + [1.0] * 15, 1), (2003, [float("nan")] * 16, 1),
           (2004, rows[0][1], None), (2005, [1.0], 0), (2006, [float("inf")] * 16, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: k for i, _, k in rows}

    def linked(a, b):
        return label[a] == label[b] and unit[a] @ unit[b] >= 0.93

    least = plain_components([*unit], linked)
    truth = {i: (sum(linked(i, j) for j in unit if j != i), least[i]) for i in unit} | {i: (0, i) for i, _, _ in odd}
    for shard in (10_000, 40):
        found = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(table, shard_vectors=shard).collect()}
        assert found == truth
    assert link_embeddings(table.limit(0)).count() == 0


def test_rare_links_among_full_shards(spark):
    rng = np.random.default_rng(9)
    far = rng.normal(size=(3000, 24))
    far[2900:] = far[:100] + rng.normal(size=(100, 24)) * 0.05  # the only links
    table = spark.createDataFrame([(i, [float(x) for x in v], 0) for i, v in enumerate(far)], "vec_id bigint, embedding array<double>, label int")
    unit = far / np.linalg.norm(far, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    found = {r.vec_id: r.n_links for r in link_embeddings(table, shard_vectors=1000).collect()}
    assert links.sum() == 200 and found == dict(enumerate(links))


# Learned models ------------------------------------------------------------------

STEMS = {"aa": ["ka", "ro", "mi", "tul"], "bb": ["schö", "pfe", "ung", "ber"], "cc": ["ción", "ñe", "lla", "dor"]}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, rng.randint(5, 80), STEMS[lang]), lang) for i, lang in enumerate([*STEMS] * 60)]
    filters = learn_languages(spark.createDataFrame(rows[:120] + [(900, None, "aa"), (901, "x", None)], "doc_id int, text string, lang string"))
    odd = [(1000, None, "und"), (1001, "", "und"), (1002, "12 34 !?", "und"), (1003, "½ ² Ⅷ", "und"), (1004, "a", filters.languages[0])]
    found = identify_language(spark.createDataFrame(rows[120:] + odd, "doc_id int, text string, lang string"), filters).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.lang_score <= 1 for r in found)
    none = learn_languages(spark.createDataFrame([], "doc_id int, text string, lang string"))
    assert none.languages == [] and none.predict("text") == ("und", 0.0)


def test_small_languages_are_learned_and_take_nothing_from_large_ones(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, 30, STEMS["aa"]) + (" zyxwvut" if i % 20 == 0 else ""), "aa") for i in range(3000)]
    rows += [(5000 + i, words(rng, 30, STEMS["cc"]), "cc") for i in range(8)] + [(6000, "zyxwvut", "one")]
    filters = learn_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"), sample_docs=400)
    assert filters.languages == ["aa", "cc", "one"]
    assert all(filters.predict(words(rng, 30, STEMS[lang]))[0] == lang for lang in ("aa", "cc") for _ in range(20))
    assert filters.predict("zyxwvut")[0] == "aa"


def test_more_languages_than_bits_in_a_word(spark):
    rows = [(i, " ".join(chr(0x4E00 + 40 * (i % 150) + k) * 3 for k in range(9)), f"l{i % 150}") for i in range(300)]
    filters = learn_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    assert all(filters.predict(text)[0] == lang for _, text, lang in rows)


def test_toxic_words_and_pairs_are_learned(spark):
    rng = random.Random(4)
    rows = []
    for i in range(900):  # "vile" marks a toxic text, and so do "so" and "bad" together
        bad = i % 4 == 0
        text = words(rng, 40, STEMS["aa"]).split() + (["vile"] if i % 8 == 0 else ["so", "bad"] if bad else ["bad", "ka", "so"])
        rows.append((i, " ".join(text), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    weights = learn_toxicity(docs.drop("toxic"), docs.where("doc_id < 700"), learner_docs=400)
    scored = score_toxicity(spark.createDataFrame(rows[700:] + [(-1, None, 0), (-2, "", 0)], "doc_id int, text string, toxic int"), weights)
    wrong = [r for r in scored.collect() if (r.toxicity >= 0.5) != (r.toxic == 1)]
    assert len(wrong) <= 6
    assert not learn_toxicity(docs, docs.limit(0)).any()


def test_text_scores_match_plain_sums_and_prefer_the_language(spark):
    rng = random.Random(6)
    texts = [words(rng, 60, STEMS["aa"]) for _ in range(200)] + [None, "", "KA ro"]
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    counts, tree = word_counts(train), grow_tree(context_counts(train, min_share=1e-3))
    known = {bytes(r.word): r.n for r in counts.collect()}
    total = sum(known.values())
    asked = [words(rng, 30, STEMS["aa"]), words(rng, 30, STEMS["bb"]), None, "", "ka Unseen word ro", "x" * 5000]
    rows = spark.createDataFrame([*enumerate(asked)], "doc_id int, text string")
    results = []
    for common in (1 << 18, 5, 0):  # all counts sent, some, none
        found = {r.doc_id: r for r in score_texts(rows, counts, tree, common_words=common).collect()}
        for i, text in enumerate(asked):
            tokens = [*(text or "").encode().lower().split(), b""]
            base = sum(np.log10((known.get(w, 0) + 0.1) / (total + 0.1 * (len(known) + 1))) for w in tokens)
            assert found[i].base_score == pytest.approx(base)
            assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(tokens), sum(w in known for w in tokens), total)
        results.append([found[i].score for i in range(len(asked))])
    assert results[0] == pytest.approx(results[1]) and results[0] == pytest.approx(results[2])
    assert results[0][0] > results[0][1] and np.isfinite(results[0]).all()
    # The chances of all short words that could come first, known and unknown, add up to at most one.
    short = [bytes(p).decode("latin-1") for n in (1, 2) for p in itertools.product(range(33, 65), repeat=n)]
    first = score_texts(spark.createDataFrame([(w,) for w in [*short, ""]], "text string"), counts, tree)
    assert 0 < sum(10 ** r.score for r in first.collect()) < 1
    # In the tree, the chances of what follows any context sum to one.
    assert (10.0 ** tree.log10[1:]).sum(axis=1) == pytest.approx(1, abs=1e-3)


# Tokenizer -------------------------------------------------------------------------

@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_and_decode_to_the_text(spark, model_file):
    import sentencepiece
    rng = random.Random(8)
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [None, "", " ", "  two  spaces ", "line\n\nbreak\t\x00\r\n", "日本語とé€😀", "<s> <0x0A> </s>", "=" * 3000, "a" * 999,
             "the internationalization of representations", "x" * 70 + " y", "　ﬁ"]
    texts += ["".join(rng.choices("aeinrst hlo\nTE.,", k=300)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, piece_ids string")
    pieces = Pieces.load(model_file)
    for common in (1 << 18, 0):
        rows = decode_pieces(encode_text(docs, pieces, common=common), pieces).collect()
        again = encode_text(docs, pieces, common=common, decoded="doc_text")
        assert {r.doc_id: r.doc_text for r in again.collect()} == {r.doc_id: r.decoded for r in rows}
        assert {r.doc_id: r.piece_ids for r in rows} == {i: None if t is None else library.encode(t) for i, t in enumerate(texts)}
        assert {r.doc_id: r.decoded for r in rows} == dict(enumerate(texts))
    assert encode_text(docs.limit(0), pieces).count() == 0
