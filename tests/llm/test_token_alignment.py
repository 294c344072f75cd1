"""The alignment of two tokenizers, against whole-text encoding and a comparison of all tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from adyield.llm import jobs, token_alignment


def test_groups_are_cut_at_every_common_end():
    rng = random.Random(1)
    pairs = []
    for _ in range(500):
        last = rng.randint(1, 40)
        pairs.append([sorted({*rng.sample(range(1, last + 1), rng.randint(0, last)), last}) for _ in range(2)])
    pairs += [[[*range(1, 5001)]] * 2, [[*range(1, 3000, 2), 3000], [*range(2, 3001, 2)]]]
    begins = np.cumsum([0] + [a[-1] for a, _ in pairs])
    a_ends, b_ends = (np.concatenate([np.array(pair[k]) + begin for pair, begin in zip(pairs, begins)]) for k in range(2))
    first = [np.cumsum([0] + [len(pair[k]) for pair in pairs]) for k in range(2)]
    groups = token_alignment.aligned_groups(a_ends, b_ends, *first)
    common = sorted({*a_ends.tolist()} & {*b_ends.tolist()})
    assert a_ends[groups[:, 1] - 1].tolist() == b_ends[groups[:, 3] - 1].tolist() == common
    assert groups[1:, [0, 2]].tolist() == groups[:-1, [1, 3]].tolist() and groups[0, [0, 2]].tolist() == [0, 0]
    few = slice(0, int(first[0][50])), slice(0, int(first[1][50]))
    links, counts = token_alignment.linked_tokens(a_ends[few[0]], b_ends[few[1]])
    spans = [list(zip([0, *ends], ends)) for ends in (a_ends[few[0]].tolist(), b_ends[few[1]].tolist())]
    assert [*map(tuple, links.tolist())] == [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]]
    assert counts.sum() == len(links)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in jobs.ALIGNED_TOKENIZERS]


def expected(texts, tokenizers):
    """Every document's row, from tokens of its whole text and all pairs of tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    one, other = Tokenizer.from_file(tokenizers[0]), SentencePieceProcessor(model_file=tokenizers[1])
    one.encode_special_tokens = True
    found = {}
    for key, text in texts.items():
        found[key] = ([], [], [], [])
        if not text:
            continue
        whole = " " + text
        a, b = one.encode(whole, add_special_tokens=False), other.encode(text)
        chars = {c: i for i, c in enumerate(_byte_characters())}
        a_bytes = [bytes(chars[c] for c in token) for token in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [other.id_to_piece(i)]]
        if b"".join(a_bytes) != whole.encode() or b"".join(b_bytes) != whole.encode():
            continue
        spans = []
        for parts in (a_bytes, b_bytes):
            ends = [sum(map(len, parts[: k + 1])) for k in range(len(parts))]
            spans.append(list(zip([0, *ends], ends)))
        links = [(a.ids[i], b[j]) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups, begin = [], 0
        for cut in cuts:
            inside = [[str(t) for t, s in zip(ids, span) if begin <= s[0] < cut] for ids, span in zip((a.ids, b), spans)]
            groups.append("|".join(map(",".join, inside)))
            begin = cut
        found[key] = (a.ids, b, groups, links)
    counts = Counter(pair for *_, links in found.values() for pair in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {
        key: (len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        for key, (a, b, groups, links) in found.items()
    }


def _byte_characters():
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 400))
    return [chr(byte) if byte in shown else chr(next(hidden)) for byte in range(256)]


def test_documents_align_as_whole_texts(spark, docs, tokenizers, monkeypatch):
    # Made up: odd white space, other scripts, control strings and bytes that need several tokens.
    odd = ["", " ", "  ", "a ", " a", "a  b", "tab\t b", "line\n\n next\r\n", "wide   x 　 y", "<|endoftext|> </s> <s> <0x41>", "kept▁apart"]
    odd += ["日本語 の 文 です", "naïve café — “quotes”", "👩‍👩‍👧 🇩🇪 x", "don't  we'll", "a\x00b \x85 c", "x" * 3000 + " " * 50, "Привет, как дела? ещё", "12 345.67 1e-9"]
    rng = random.Random(3)
    letters = ["a", "b", "The", " ", " ", "  ", "\n", "\t", "é", "ß", "日", " ", "　", "1", "!", "'s", "▁", "😀", "<unk>"]
    texts = dict(enumerate([None, *odd, *("".join(rng.choices(letters[:-3] if k % 3 else letters, k=rng.randint(1, 30))) for k in range(400))]))
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 500)

    def aligned(rows):
        found = token_alignment.aligned(docs(rows), *tokenizers)
        return found.documents.join(found.frequencies, "document").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")

    got = {r["doc_id"]: tuple(r)[1:] for r in aligned(list(texts.items())).collect()}
    assert got == expected(texts, tokenizers)
    assert sum(row[0] > 0 for row in got.values()) > 300
    assert aligned([]).count() == 0
    assert [r["n_a"] for r in aligned([(None, "one"), (None, "one"), (1, None)]).orderBy("doc_id", "n_a").collect()] == [1, 1, 0]


def test_tokens_of_short_pieces_are_kept(tokenizers, monkeypatch):
    pair, encoded = token_alignment.TokenizerPair(*tokenizers), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, pair._a = pair._a, Counted()
    texts = token_alignment.pa.array(["word, word; don't word!", "another word", "x" * 100])
    pieces = token_alignment._pieces(texts, pair.splits)[0].dictionary.to_pylist()
    assert pieces == [b" word", b",", b";", b" don't", b"!", b" another", b" " + b"x" * 100]
    first = [[part.tolist() for part in found] for found in pair.encode(pieces)]
    encoded.clear()
    assert [[part.tolist() for part in found] for found in pair.encode(pieces)] == first
    assert encoded == [" " + "x" * 100]
    # Beyond the limit, only pieces of the latest block stay.
    monkeypatch.setattr(token_alignment, "KNOWN_PIECES", 6)
    pair.encode([b" new", b" word"])
    encoded.clear()
    pair.encode([b" new", b" word", b","])
    assert encoded == [","]


def test_few_blocks_are_held_at_once(docs, tokenizers, monkeypatch, tmp_path):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 100)
    rows = [(k, f"some words of text {k} " * 10) for k in range(60)]
    token_alignment._write_blocks(docs(rows).coalesce(1), *tokenizers, str(tmp_path / "blocks"))
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "blocks").glob("*.parquet")]
    sizes = [m.row_group(k).num_rows for m in files for k in range(m.num_row_groups)]
    assert sum(sizes) > 2 * token_alignment.BLOCKS_HELD >= 2 * max(sizes)


def test_digests_are_those_of_the_groups(docs, tokenizers):
    rows = {r["doc_id"]: r for r in jobs.alignment_digests(docs([(1, "one two"), (2, None)]), *tokenizers).collect()}
    groups = token_alignment.aligned(docs([(1, "one two")]), *tokenizers).documents.first()["groups"]
    assert rows[1]["groups_sha256"] == hashlib.sha256(groups.encode()).hexdigest() and rows[2]["groups_sha256"] == ""
