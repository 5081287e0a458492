"""Personal data, token alignment and fill-in-the-middle against brute-force versions, over small made-up texts."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from portlake.llm import alignment, fill_middle, privacy
from portlake.llm.queries import piece_file, tokenizer_file

COLUMNS = "doc_id long, text string, row long, spans string, output string, a int"


def frame(spark, texts):
    """The texts with columns whose names clash with those the operators add."""
    return spark.createDataFrame([(i, t, 1, "x", "y", 2) for i, t in texts], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    words = ["the", "of", "Haus", "naïve", "東京", "tokenization", "x1", "  ", "\n", "\t", "don't", "😀", "aaaaaaaa", "∀x", "ﬁ", "1,234.5", "<|endoftext|>", "</s>", "<P", ">"]
    made_up = [" ".join(pick.choice(words) for _ in range(pick.randint(1, 60))) for _ in range(40)]
    odd = [None, "", " ", "a", "▁", "\0", "é", "a" * 3000 + " b" * 500, "<S> quoted", " leading", "trailing \n"]
    return list(enumerate([*made_up, *odd, made_up[0]]))


# -- fill in the middle

def test_examples_restore_the_text(spark, texts):
    found = fill_middle.restore_documents(fill_middle.fill_in_middle(frame(spark, texts), plain_percent=30, suffix_first_percent=50)).collect()
    assert len(found) == len(texts) and {r.form for r in found} == {"plain", "psm", "spm"}
    expected = dict(texts)
    for r in found:
        text = expected[r.doc_id] or ""
        h = [int(hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 70:
            form, output = "plain", text
        elif h[3] % 100 < 50:
            form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (r.form, r.output, r.n, r.text) == (form, output, len(text), text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if form == "plain" else (a, b - a))
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert sum(p.length for p in r.pieces) == len(output.encode())


def test_no_documents(spark):
    none = frame(spark, [(1, "x")]).filter("doc_id > 1")
    assert fill_middle.restore_documents(fill_middle.fill_in_middle(none)).count() == 0
    assert privacy.find_personal_data(none).count() == 0
    assert alignment.score_links(alignment.align_tokens(none, tokenizer_file(), piece_file())).count() == 0


# -- token alignment

def brute_groups(text, a, b, vocab, pieces):
    """The groups of one text, token by token; None where a vocabulary changes the text."""
    content = (" " + text).encode()
    ids = ([*a.encode(" " + text, add_special_tokens=False).ids], pieces.encode(text))
    spell = [lambda i: vocab[i], lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()]
    if not text or any(b"".join(map(s, side)) != content for s, side in zip(spell, ids)):
        return None
    groups, at, i, j, length = [([], [])], [0, 0], 0, 0, len(content)
    while i < len(ids[0]) or j < len(ids[1]):
        if at[0] <= at[1] and i < len(ids[0]):
            groups[-1][0].append(ids[0][i])
            at[0] += len(spell[0](ids[0][i]))
            i += 1
        else:
            groups[-1][1].append(ids[1][j])
            at[1] += len(spell[1](ids[1][j]))
            j += 1
        if at[0] == at[1] and at[0] < length and groups[-1][1]:
            groups.append(([], []))
    return groups


def test_alignment(spark, texts):
    import sentencepiece
    from tokenizers import Tokenizer

    a, pieces = Tokenizer.from_file(tokenizer_file()), sentencepiece.SentencePieceProcessor(model_file=piece_file())
    a.encode_special_tokens = True
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spelled = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    vocab = {i: bytes(spelled[c] for c in t) for t, i in a.get_vocab().items() if all(c in spelled for c in t)}
    groups = {i: brute_groups(t or "", a, pieces=pieces, vocab=vocab, b=None) for i, t in texts}
    links = {i: Counter((x, y) for left, right in g or [] for x in left for y in right) for i, g in groups.items()}
    counts = Counter(pair for found in links.values() for pair in found)
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    found = alignment.score_links(alignment.align_tokens(frame(spark, texts), tokenizer_file(), piece_file())).collect()
    assert len(found) == len(texts)
    assert sum(g is None for g in groups.values()) >= 3
    for r in found:
        g, pairs = groups[r.doc_id], links[r.doc_id]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g or [])
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if g else "")
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(x) for x, _ in g or []), sum(len(y) for _, y in g or []), len(g or []))
        assert r.n_links == sum(pairs.values())
        assert r.n_best == sum(n for p, n in pairs.items() if counts[p] == best[p[0]])
        assert r.count_sum == sum(n * counts[p] for p, n in pairs.items())


def test_groups_are_found_without_sorting(monkeypatch):
    """Made-up ends of tokens: both sides end at 3, 4 and 9."""
    for name in ("intersect1d", "searchsorted", "lexsort"):
        monkeypatch.delattr(np, name)
    a, b = np.array([1, 3, 4, 9]), np.array([3, 4, 6, 8, 9])
    vocabulary = SimpleNamespace(lengths_a=np.diff(a, prepend=0), lengths_b=np.diff(b, prepend=0))
    found = alignment.Aligned(vocabulary, [(np.arange(4), np.arange(5))])
    assert found.group_a.tolist() == [0, 0, 1, 2] and found.group_b.tolist() == [0, 1, 2, 2, 2]
    assert found.links().tolist() == [2 + 1 + 3]


# -- personal data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(d) for d in re.sub("[^0-9]", "", value)]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_patterns(spark):
    """All addresses and numbers are made up for the test."""
    pick = random.Random(7)
    parts = ["a@b.c", "@", "x@y", ".", "me.you@mail.example.com", "10.0.0.1", "256.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", "+1", " ", "é", "-", "0", "٣", "@b.c@d.e", "\n"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(1, 12))) for _ in range(400)]
    texts += ["1" * 200_000, "a" * 200_000, "1." * 50_000, "+1" + " " * 100_000, "4111-1111-1111-1111"]
    for text in texts:
        expected = [(k, *m.span()) for k, (kind, p) in enumerate(PATTERNS.items()) if len(text) < 1000 for m in re.finditer(p, text) if passes(kind, m.group())]
        if len(text) < 1000:
            assert privacy.protected_spans(text) == expected, text
        else:
            assert all(k == 1 for k, *_ in privacy.protected_spans(text))


def test_disclosure_is_the_share_of_information(spark):
    """12 of 16 texts with the made-up word name the address, which 12 of 64 texts hold."""
    texts = [f"a{i} word b{i} me@mail.example.com" for i in range(12)] + ["word"] * 4 + ["other"] * 48
    docs = frame(spark, enumerate(texts))
    found = privacy.disclosing_terms(docs, privacy.scan_protected(docs), least=0.1).collect()
    assert [round(r.disclosure, 6) for r in found] == [round(math.log(64 * 12 / 16 / 12) / math.log(64 / 12), 6)]
