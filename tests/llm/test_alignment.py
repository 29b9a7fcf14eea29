import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np

from shopmarts.llm.alignment import aligned_tokens, last_of_group, token_at
from tests.llm.helpers import documents


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def spans(ids, tokens):
    at, out = 0, []
    for i in ids:
        out.append((i, at, at + len(tokens(i))))
        at = out[-1][2]
    return out


def aligned_by_hand(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def bytes_a(i):
        return bytes(byte[c] for c in first.id_to_token(i))

    def bytes_b(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    out, linked, docs_with = {}, {}, Counter()
    for doc, text in texts.items():
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        if not text or {b"".join(map(bytes_a, a)), b"".join(map(bytes_b, b))} != {(" " + text).encode()}:
            out[doc] = (0, 0, 0, 0, "")
            linked[doc] = []
            continue
        a, b = spans(a, bytes_a), spans(b, bytes_b)
        linked[doc] = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        docs_with.update(set(linked[doc]))
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [[[str(t[0]) for t in side if lo < t[2] <= hi] for side in (a, b)] for lo, hi in zip([0, *cuts], cuts, strict=False)]
        written = ";".join("|".join(",".join(side) for side in g) for g in groups)
        out[doc] = (len(a), len(b), len(cuts), len(linked[doc]), hashlib.sha256(written.encode()).hexdigest())
    most = defaultdict(int)
    for (a, _), n in docs_with.items():
        most[a] = max(most[a], n)
    return {d: (*r[:4], sum(docs_with[x] == most[x[0]] for x in linked[d]), sum(docs_with[x] for x in linked[d]), r[4]) for d, r in out.items()}


def test_same_groups_and_links_as_comparing_all_tokens(spark):
    rng = random.Random(3)
    parts = ["the ", "interesting", "ly", " wörter", "\n\n", "  ", "日本語", "123", "...", "<|endoftext|>", "<s>", "é", "\t", "A", "ing ", "\U0001f600"]
    texts = {i: "".join(rng.choices(parts, k=rng.randint(1, 40))) for i in range(60)}
    texts |= {100: None, 101: "", 102: " ", 103: "a piece▁mark", 104: "x" * 3000, 105: "\x00a", 106: "same text", 107: "same text"}
    got = aligned_tokens(documents(spark, [*texts.items()]), path("byte_bpe_50k.json"), path("piece_bpe_32k.model"), block_bytes=500).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == aligned_by_hand(texts) and len(got) == len(texts)


def test_groups_end_where_both_sides_end():
    rng = np.random.default_rng(5)
    for _ in range(200):
        n = int(rng.integers(1, 40))
        a, b = (np.append(np.flatnonzero(rng.random(n) < share) + 1, n + 1) for share in (0.3, 0.6))
        last_a, last_b = last_of_group(a, b, token_at(a), token_at(b))
        common = np.intersect1d(a, b)
        assert (b[last_a] == common[np.searchsorted(common, a)]).all()
        assert (b[last_b] == common[np.searchsorted(common, b)]).all()


def test_long_white_space_and_empty_tables(spark):
    rows = aligned_tokens(documents(spark, [(1, " " * 1_200_000)]), path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).collect()
    assert rows[0].n_a > 0 and rows[0].n_links >= max(rows[0].n_a, rows[0].n_b)
    assert aligned_tokens(documents(spark, []), path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).count() == 0
