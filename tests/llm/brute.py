"""Plain Python versions of the corpus operators, for small inputs."""

import hashlib
import math
import re
import zlib
from collections import Counter

BLANKS = " \t\n\x0b\f\r"


def sha(data) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def lines(docs):
    """doc_id -> (lines, dropped lines, text left)."""
    key = lambda line: lower(line.strip(BLANKS))
    holders = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = {}
    for doc, text in docs:
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        out[doc] = (len(every), len(every) - len(kept), "\n".join(kept))
    return out


def measures(text):
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    full = [x for x in text.split("\n") if x.strip(BLANKS)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated))


def repeats(docs, length):
    """doc_id -> (bytes left, removed stretches)."""
    data = [(doc, (text or "").encode()) for doc, text in docs]
    first = {}
    for doc, text in data:
        for i in range(len(text) - length + 1):
            first[text[i : i + length]] = min(doc, first.get(text[i : i + length], doc))
    out = {}
    for doc, text in data:
        gone = [False] * (len(text) + 1)
        for i in range(len(text) - length + 1):
            if first[text[i : i + length]] < doc:
                gone[i : i + length] = [True] * length
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(text)))
        out[doc] = (bytes(b for b, g in zip(text, gone) if not g), spans, sum(gone[: len(text)]))
    return out


def benchmark(docs, items, size=10):
    """doc_id -> (words, hit words, sorted items)."""
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = {}
    for item, text in items:
        found = words(text)
        width = min(size, len(found))
        for i in range(len(found) - width + 1 if width else 0):
            windows.setdefault(tuple(found[i : i + width]), set()).add(str(item))
    widths, out = {len(w) for w in windows}, {}
    for doc, text in docs:
        found, hit, seen = words(text), set(), set()
        for width in widths:
            for i in range(len(found) - width + 1):
                if (owners := windows.get(tuple(found[i : i + width]))) is not None:
                    hit.update(range(i, i + width))
                    seen |= owners
        out[doc] = (len(found), len(hit), sorted(seen))
    return out


def ngrams(text, n=5):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def checksum(data: bytes) -> int:
    return zlib.crc32(data)


def ranked(docs, items, top):
    """(item, rank, doc, score) of the best documents by integer scores."""
    words = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(doc, found) for doc, text in docs if (found := Counter(words.findall(lower(text or ""))))]
    total = sum(sum(found.values()) for _, found in counts)
    holders = Counter(term for _, found in counts for term in found)
    out = []
    for item, text in items:
        scores = []
        for doc, found in counts:
            m = 100 - 50 + 50 * sum(found.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[term] + 1)))
                        * (10**9 * found[term] // (1000 * found[term] + 20 * m)) for term in set(words.findall(lower(text or ""))))
            scores += [(-score, doc)] if score > 0 else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return out


def aligned(tokens):
    """Groups, links with their corpus-wide counts, and best links of (doc, a, b) lists of (id, bytes)."""
    links, groups = {}, {}
    for doc, a, b in tokens:
        spans = []
        for side in (a, b):
            at, found = 0, []
            for number, data in side:
                found.append((number, at, at + len(data)))
                at += len(data)
            spans.append(found)
        links[doc] = [(x, y) for x, p, q in spans[0] for y, r, s in spans[1] if p < s and r < q]
        at, parts = 0, []
        for end in sorted({q for _, _, q in spans[0]} & {s for _, _, s in spans[1]}):
            parts.append("|".join(",".join(str(x) for x, _, q in side if at < q <= end) for side in spans))
            at = end
        groups[doc] = ";".join(parts)
    counts = Counter(pair for found in links.values() for pair in found)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return {doc: (groups[doc], len(found), sum(counts[p] == most[p[1]] for p in found), sum(counts[p] for p in found))
            for doc, found in links.items()}
