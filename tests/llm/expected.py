"""Plain restatements of what the operators compute, for comparison on small inputs."""

import hashlib
import re
from collections import Counter

import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def copies(docs):
    """{doc_id: (keep_id, group_size, digest)} of (doc_id, text) pairs."""
    groups = {}
    for i, t in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    return {i: (min(ids), len(ids), sha(t)) for t, ids in groups.items() for i in ids}


def fingerprint(text):
    w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not w:
        return 0
    shingles = [" ".join(w[k:k + 3]) for k in range(max(1, len(w) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius=2):
    """{doc_id: smallest reachable doc_id} of {doc_id: fingerprint}."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    first = {}
    for i in sorted(prints):
        first.setdefault(prints[i], i)
        root[i] = first[prints[i]]
    heads = list(first.items())
    for k, (a, i) in enumerate(heads):
        for b, j in heads[:k]:
            if (a ^ b).bit_count() <= radius:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in prints}


def quality(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    w = words(text)
    windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
    often = Counter(windows)
    covered = {k + d for k, x in enumerate(windows) if often[x] > 1 for d in range(3)}
    lines = [x for x in text.split("\n") if words(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def chat(turns):
    """{conv_id: (turns, assistant text)} of (conv_id, turn, role, text) rows."""
    out = {}
    for c, _, role, text in sorted(turns, key=lambda t: (t[0], t[1], t[2] or "", t[3] or "")):
        out.setdefault(c, []).append((role or "", text or ""))
    return {c: (ts, "".join(t for r, t in ts if r == "assistant")) for c, ts in out.items()}


def vector_codes(vectors, parts=4, entries=256, rounds=4):
    """({row: (codes, error)}, codebooks) of a list of integer vectors, comparing every entry."""
    cut = [[v[k * len(v) // parts:(k + 1) * len(v) // parts] for v in vectors] for k in range(parts)]
    books = [[list(x) for x in part[:entries]] for part in cut]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for part, book in zip(cut, books):
            members = {}
            for x in part:
                members.setdefault(nearest(x, book)[1], []).append(x)
            for k, xs in members.items():
                book[k] = [sum(c) // len(xs) for c in zip(*xs)]
    found = [[nearest(part[i], book) for part, book in zip(cut, books)] for i in range(len(vectors))]
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in enumerate(found)}, books


def divergence(docs, min_docs, ranks=50):
    """Rows of the source audit, from (text, lang, source) rows."""
    counts, spread = {}, Counter()
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        found = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(found)
        spread.update((lang, t) for t in set(found))
    out = set()
    for lang, sources in counts.items():
        kept = [t for (x, t), n in spread.items() if x == lang and n >= min_docs]

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (c[t] + 5) // total for t in kept}

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for s, c in sources.items():
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(p[s][t] - q[t], t) for t in kept if c[t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items = sorted(items, key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, k) for k, (value, item) in enumerate(items, 1) if part == "pair" or k <= ranks}
    return out


def known_secrets(text):
    """Spans of secrets in known forms, as kind:start:end."""
    text, spans = text or "", []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (kind, pattern, flags, least, group) in enumerate([
        ("assign", assign, re.I | re.A, 6, 2), ("access", r"AKIA[A-Z0-9]+", 0, 20, 0), ("hex", r"[0-9a-f]+", 0, 24, 0),
    ]):
        spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return [s for _, _, s in sorted(spans)]
