"""Jobs that compare documents across the corpus, against plain versions over the same rows."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.llm import jobs
from cartwise.llm.merkle_manifest import fold_proof, merkle_manifest
from cartwise.llm.repeated_lines import drop_repeated_lines
from cartwise.llm.token_alignment import PieceTokens, align_ends, align_tokens, gallop, link_counts, rate_links

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "This line is long enough to be told apart from others"
#: Made-up rows: repeated and empty texts, nulls, odd white space, control marks and one long text.
ODD = [
    (1, f"{LONG}\nshort\n\t{LONG.upper()} ", "en", "a", 9), (2, f"short\n{LONG}", "en", None, 9), (3, LONG + "\r", None, "a", None),
    (4, "", "en", "a", 0), (5, None, None, None, None), (6, f"\n{LONG}\n\n", "fr", "b", 3), (7, f"{LONG}\n{LONG}", "fr", "b", 3),
    (8, " ", "fr", "b", 1), (9, "a▁b  c d", "é", "b", 3), (10, "<s> <|endoftext|> </s> ½ 漢字 \U0001f600 tab\tend  ", "en", "b", 3),
    (11, "naïve  words,\n\n  and   gaps \n " * 4000, "en", "b", 3), (12, "x" * 70000, "en", "b", 3), (-3, "A b", "en", "b", 3),
    *[(100 + i, f"Document {i} says {i % 7}\n{'The same forty characters or more, always.' if i % 2 else i}", "de", "c", i) for i in range(600)],
]


@pytest.fixture(scope="module", params=["odd", "small", "empty"])
def corpus(spark, small_dir, tmp_path_factory, request):
    """A folder with a table of documents, and its rows."""
    if request.param == "small":
        return small_dir, [r.asDict() for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    folder = str(tmp_path_factory.mktemp(request.param))
    table = spark.createDataFrame(ODD if request.param == "odd" else [], SCHEMA)
    table.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, [r.asDict() for r in table.collect()]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return text and text.translate({c: c + 32 for c in range(65, 91)})


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found


# Repeated lines -----------------------------------------------------------------

def plain_lines(rows, min_chars=40, min_docs=5):
    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    held = defaultdict(set)
    for r in rows:
        for line in (r["text"] or "").split("\n"):
            held[key(line)].add(r["doc_id"])
    gone = {k: max(ids) for k, ids in held.items() if len(k) >= min_chars and len(ids) >= min_docs}
    for r in rows:
        lines = (r["text"] or "").split("\n")
        kept = [x for x in lines if gone.get(key(x), r["doc_id"]) == r["doc_id"]]
        yield {"doc_id": r["doc_id"], "n_lines": len(lines), "n_dropped": len(lines) - len(kept), "text": "\n".join(kept)}


def test_shared_lines_stay_in_one_document(spark, corpus):
    folder, rows = corpus
    expected = {r["doc_id"]: {**r, "kept_sha256": sha(r["text"])} for r in plain_lines(rows)}
    for r in expected.values():
        del r["text"]
    assert by_id(jobs.distinct_lines(spark, folder)) == expected


def test_lines_are_joined_when_there_are_too_many_to_send(spark, corpus):
    folder, rows = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("n_lines", F.lit("replaced"))
    found = by_id(drop_repeated_lines(docs, most_indexed=-1))
    assert {(k, r["text"], r["n_lines"], r["n_dropped"], r["source"]) for k, r in found.items()} == {
        (r["doc_id"], r["text"], r["n_lines"], r["n_dropped"], source["source"]) for r, source in zip(plain_lines(rows), rows)}


def test_index_with_many_shards_finds_every_line_and_no_other(spark):
    from cartwise.llm.repeated_lines import LineIndex

    lines = spark.range(300_000).select(F.xxhash64("id").alias("line"), (F.col("id") % 9).cast("int").alias("docs"), F.col("id").alias("last"))
    index = LineIndex.build(lines, 300_000)
    probes = np.array([r[0] for r in spark.range(290_000, 310_000).select(F.xxhash64("id")).collect()])
    doc = np.full(len(probes), 295_000)
    assert index.repeated(probes, doc, 5).tolist() == [i < 300_000 and i % 9 >= 5 and i != 295_000 for i in range(290_000, 310_000)]
    assert len(index.fingerprints) == 300_000 and len(index.words) * 64 < 5 * 300_000


# Manifest -----------------------------------------------------------------------

def plain_tree(digests):
    """(top, proofs) of a list of digests; a proof lists (left, right) from the leaf up."""
    proofs, at = [[] for _ in digests], [*range(len(digests))]
    while len(digests) > 1:
        for proof, i in zip(proofs, at):
            first = i // 8 * 8
            proof.append(("".join(digests[first:i]), "".join(digests[i + 1:first + 8])))
        digests = [sha("".join(digests[i:i + 8])) for i in range(0, len(digests), 8)]
        at = [i // 8 for i in at]
    return digests[0] if digests else None, proofs


def plain_leaf(r, text):
    fields = [r["doc_id"], r["source"], r["lang"], r["n_chars"], text]
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def test_manifest_proves_each_document(spark, corpus):
    folder, rows = corpus
    order = sorted(rows, key=lambda r: (r["lang"] is not None, (r["lang"] or "").encode(), r["doc_id"]))
    groups = [[*g] for _, g in groupby(order, key=lambda r: r["lang"])]
    trees = [plain_tree([plain_leaf(r, r["text"]) for r in g]) for g in groups]
    root, above = plain_tree([top for top, _ in trees])
    expected = {}
    for group, (subroot, proofs), over in zip(groups, trees, above):
        for r, proof in zip(group, proofs):
            changed = zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0
            folded = plain_leaf(r, lower(r["text"]) if changed else r["text"])
            for left, right in proof + over:
                folded = sha(left + folded + right)
            expected[r["doc_id"]] = {
                "doc_id": r["doc_id"], "leaf": plain_leaf(r, r["text"]), "subroot": subroot, "root": root,
                "proof_sha256": sha("".join(a + b for a, b in proof + over)), "folded_root": folded, "verified": folded == root}
    assert by_id(jobs.dataset_manifest(spark, folder)) == expected


def test_manifest_takes_repeated_rows_null_keys_and_many_groups(spark):
    rows = [(i % 50 or None, f"g{i % 700}", "x") for i in range(3000)]
    table = spark.createDataFrame(rows + rows[:5], "doc_id int, kind string, digest string")
    sealed = merkle_manifest(table, ["doc_id", "kind", "digest"], "kind", carry=["digest"])
    state = sealed.agg(F.count("*"), F.count_distinct("root"), F.count_distinct("subroot"),
                       F.min(fold_proof(F.col("leaf"), F.col("proof")) == F.col("root")), F.min("digest")).first()
    assert tuple(state) == (3005, 1, 700, True, "x")


# Token alignment ------------------------------------------------------------------

def test_galloping_finds_the_place_of_every_end():
    rng = np.random.default_rng(5)
    for size in (1, 2, 5, 60, 700):
        for other in (1, 3, 60, 5000):
            short, long = (np.unique(np.append(rng.integers(1, 9000, n), 9000)).tolist() for n in (size, other))
            assert gallop(short, long) == np.searchsorted(long, short).tolist()
    first, last, common = align_ends([3, 5, 9], [1, 3, 9])
    assert (first.tolist(), last.tolist(), common.tolist()) == ([0, 2, 2], [1, 2, 2], [True, False, True])


def plain_alignment(rows, folder):
    """Tokens from the vocabularies' own libraries, compared pair by pair."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, pre_tokenizers

    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = sorted(pre_tokenizers.ByteLevel.alphabet())
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    spelled = {chr(b): b for b in plain} | dict(zip([c for c in shown if ord(c) > 255], [b for b in range(256) if b not in plain]))
    docs, counts = {}, Counter()
    for r in rows:
        text, groups, links = " " + (r["text"] or ""), [], Counter()
        a = one.encode(text, add_special_tokens=False) if r["text"] else None
        a = [(i, bytes(spelled[c] for c in t)) for i, t in zip(a.ids, a.tokens)] if a else []
        b = [(i, bytes([int(t[3:5], 16)]) if two.is_byte(i) else t.replace("▁", " ").encode())
             for i in two.encode(r["text"] or "") for t in [two.id_to_piece(i)]]
        if any(b"".join(t for _, t in side) != text.encode() for side in (a, b)):
            a, b = [], []
        i = j = at_a = at_b = 0
        group = ([], [])
        while i < len(a) or j < len(b):
            if at_a <= at_b and i < len(a):
                group[0].append(a[i][0])
                at_a, i = at_a + len(a[i][1]), i + 1
            else:
                group[1].append(b[j][0])
                at_b, j = at_b + len(b[j][1]), j + 1
            if at_a == at_b:
                groups.append(group)
                group = ([], [])
        ends = [np.cumsum([len(t) for _, t in side]) for side in (a, b)]
        near = 0
        for (x, t), end in zip(a, ends[0]):
            while near < len(b) and ends[1][near] <= end - len(t):
                near += 1
            k = near
            while k < len(b) and ends[1][k] - len(b[k][1]) < end:
                links[x, b[k][0]] += 1
                k += 1
        docs[r["doc_id"]] = (len(a), len(b), groups, links)
        counts.update(links.keys())
    most = Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return {doc: {
        "doc_id": doc, "n_a": n_a, "n_b": n_b, "n_groups": len(groups), "n_links": sum(links.values()),
        "n_best": sum(t for p, t in links.items() if counts[p] == most[p[0]]), "count_sum": sum(t * counts[p] for p, t in links.items()),
        "groups_sha256": sha(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)) if n_a else ""}
        for doc, (n_a, n_b, groups, links) in docs.items()}


def test_alignment_equals_a_comparison_of_all_tokens(spark, corpus):
    folder, rows = corpus
    assert by_id(jobs.token_alignment(spark, folder)) == plain_alignment(rows, os.environ["TOKENIZER_DIR"])


def test_rare_links_are_joined_with_their_counts(spark, small_dir):
    pieces = PieceTokens(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("links", F.lit("replaced"))
    aligned = align_tokens(docs, pieces, pieces).cache()
    counts = link_counts(aligned).cache()
    whole, rare = (by_id(rate_links(aligned, counts, common).select("doc_id", "n_links", "n_best", "count_sum")) for common in (1 << 20, 50))
    assert whole == rare and len(whole) == docs.count()
