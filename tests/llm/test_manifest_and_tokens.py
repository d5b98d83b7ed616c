"""Manifests, token alignment and packing against plain Python. The odd texts are made up."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm import jobs, merkle
from touchline.llm.packing import plan
from touchline.llm.token_alignment import with_alignment
from touchline.llm.vocabularies import byte_level

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"
ODD = [None, "", " ", "a", "A  b\n\n c", "été 日本 🙂 x", "x<|endoftext|>y <s> <0x41> <unk>", "a▁b", "\x00\x01 \x7f", "aaaa" * 5000, " " * 30_000 + "x", "word " * 3000, "Größe GRÖSSE"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()]
    odd = [(1_000_000 + i, None if i % 2 else "alone" if i == 4 else "é", None, i, text) for i, text in enumerate(ODD)]
    return docs + odd + odd[3:6] + [(None, None, None, None, None), (1_000_003, "é", "x", 0, "one id, two rows")]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens"))
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    table.withColumns({name: F.lit("x") for name in ("tree", "rank", "leaf", "id", "row", "length")}).repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


def _leaf(row):
    return sha("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def _tree(level):
    """Root of a list of digests, and each one's siblings level by level as (before, after)."""
    paths, above = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        runs = [level[i : i + 16] for i in range(0, len(level), 16)]
        for i, own in enumerate(above):
            for leaf in own:
                run = runs[i // 16]
                paths[leaf].append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        above = [sum(above[i : i + 16], []) for i in range(0, len(above), 16)]
        level = [sha("".join(run)) for run in runs]
    return level[0], paths


def _proofs(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(((row[0] is not None, row[0] or 0), _leaf(row), row))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for _, leaf, _ in sorted(groups[s], key=lambda x: x[:2])]) for s in order}
    root, tops = _tree([trees[s][0] for s in order])
    for source, top in zip(order, tops):
        for (_, leaf, row), path in zip(sorted(groups[source], key=lambda x: x[:2]), trees[source][1]):
            tampered = row[4]
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and tampered is not None:
                tampered = "".join(c.lower() if "A" <= c <= "Z" else c for c in tampered)
            folded = _leaf((*row[:4], tampered))
            for before, after in path + top:
                folded = sha(before + folded + after)
            yield row[0], leaf, trees[source][0], root, sha("".join(b + a for b, a in path + top)), folded, folded == root


def test_inclusion_proofs(spark, folder, rows):
    found = jobs.inclusion_proofs(spark, folder)
    assert Counter(map(tuple, found.collect())) == Counter(_proofs(rows))
    assert not found.where("NOT verified").isEmpty()


@pytest.mark.parametrize("sizes", [[1], [16], [17], [1, 1], [257, 1, 16], [2] * 20])
def test_manifests_of_any_shape(spark, sizes):
    rows = [(i, f"s{group:02}", None, None, "x") for group, n in enumerate(sizes) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    built = merkle.build(table, merkle.digest_of(*map(F.col, table.columns)), "source", "doc_id")
    wanted = built.leaves.where("rank % 3 = 0")
    found = merkle.with_proofs(built, wanted).select("row.doc_id", "leaf", "subroot", merkle.proof_digest(F.col("proof")), merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert Counter(map(tuple, found)) == Counter((i, leaf, subroot, proof, root) for i, leaf, subroot, root, proof, _, _ in _proofs(rows) if i % 3 == 0)


def _reference_tokens():
    bytewise = Tokenizer.from_file(BYTES)
    bytewise.encode_special_tokens = True
    return lambda text: bytewise.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \n\t'abcst9.é"), max_size=60))
def test_byte_level_ids_are_those_of_the_file(text):
    assert byte_level(BYTES)[0](text) == _reference_tokens()(text)


def test_byte_level_ids_of_odd_texts():
    reference = _reference_tokens()
    for text in [*filter(None, ODD), "x" + "\n \t" * 20_000 + "\x1c y" + " " * 15_000 + "z"]:
        assert byte_level(BYTES)[0](text) == reference(text)


def _plain_alignment(texts):
    encode, model = _reference_tokens(), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    file = Tokenizer.from_file(BYTES)
    letters = {c: b for b, c in enumerate(_letters())}
    token_bytes = {i: bytes(letters[c] for c in token) for token, i in file.get_vocab().items() if i < 50256}
    piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    docs, held = [], Counter()
    for text in texts:
        a, b = (encode(" " + text), model.encode(text)) if text else ([], [])
        sides = [[(i, token_bytes[i]) for i in a], [(i, piece(i)) for i in b]]
        if any(b"".join(x for _, x in side) != (" " + (text or "")).encode() for side in sides):
            sides = [[], []]
        spans = []
        for side in sides:
            at, own = 0, []
            for i, token in side:
                own.append((i, at, at + len(token)))
                at += len(token)
            spans.append(own)
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups, links, x, y = [], [], 0, 0
        for cut in cuts:
            ga, gb = [], []
            while x < len(spans[0]) and spans[0][x][2] <= cut:
                ga.append(spans[0][x])
                x += 1
            while y < len(spans[1]) and spans[1][y][2] <= cut:
                gb.append(spans[1][y])
                y += 1
            groups.append(",".join(str(i) for i, *_ in ga) + "|" + ",".join(str(i) for i, *_ in gb))
            links += [(i, j) for i, s, e in ga for j, t, f in gb if s < f and t < e]
        docs.append((len(spans[0]), len(spans[1]), len(cuts), links, sha(";".join(groups)) if cuts else ""))
        held.update(set(links))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    return [(n_a, n_b, n, len(links), digest, sum(held[link] == best[link[0]] for link in links), sum(held[link] for link in links)) for n_a, n_b, n, links, digest in docs]


def _letters():
    """The letter of each byte in a byte-level file."""
    plain, more = [*range(33, 127), *range(161, 173), *range(174, 256)], 0
    for byte in range(256):
        if byte in plain:
            yield chr(byte)
        else:
            yield chr(256 + more)
            more += 1


@pytest.mark.parametrize("head", [0, 100, 1 << 18])
def test_token_alignments(spark, rows, head):
    texts = [row[4] for row in rows if row[4] is None or len(row[4]) < 16_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r[0]: tuple(r)[1:] for r in with_alignment(docs, BYTES, PIECES, head).collect()}
    assert [found[i] for i in range(len(texts))] == _plain_alignment(texts)


def test_packed_sequences(spark, folder, rows):
    encode, found = _reference_tokens(), jobs.packed_sequences(spark, folder).collect()
    expected = Counter()
    for doc_id, *_, text in rows:
        ids = [*encode(text or ""), 0]
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            expected[doc_id, start, len(piece), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece)), len(ids)] += 1
    assert Counter(tuple(r)[:5] for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    ends = []
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        ends.append(at)
    assert max(ends) <= 1024 and sum(ends) > 0.97 * 1024 * len(ends)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9), min_size=1))
def test_plans_use_every_piece_once_and_fill_each_sequence_as_far_as_they_can(counts):
    left = Counter(counts)
    for times, chosen in plan(counts, 30):
        for _ in range(times):
            longest = max(left)
            sums = {longest}
            for length, n in (left - Counter([longest])).items():
                sums |= {s + k * length for s in sums for k in range(1, n + 1) if s + k * length <= 30}
            assert sum(length * n for length, n in chosen.items()) == max(sums) and chosen[longest]
            left -= Counter(chosen)
    assert not left


def test_empty_tables(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    for job in (jobs.inclusion_proofs, jobs.token_alignments, jobs.packed_sequences):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
