"""The corpus jobs over lists of texts, written as plainly as possible, to compare results with."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

BLANKS = " \t\n\x0b\x0c\r"
sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def shared_lines(docs, min_chars=40, min_docs=5):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))
    holders = defaultdict(set)
    for i, t in docs:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or i == max(holders[key(x)])]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def repeated_strings(docs, length=400):
    seen = Counter()
    for _, t in docs:
        data = (t or "").encode()
        seen.update(data[k : k + length] for k in range(len(data) - length + 1))
    out = {}
    for i, t in docs:
        data = (t or "").encode()
        off = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if seen[data[k : k + length]] > 1:
                off[k : k + length] = b"\1" * length
        kept = bytes(b for b, o in zip(data, off) if not o)
        out[i] = (len(data), sum(off), len(re.findall(b"\1+", bytes(off))), sha(kept))
    return out


def contamination(docs, items, window=13):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    wanted = defaultdict(set)
    for name, t in items:
        w = words(t)
        n = min(window, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            wanted[tuple(w[k : k + n])].add(str(name))
    sizes = {len(k) for k in wanted}
    out = {}
    for i, t in docs:
        w = words(t)
        hit, found = set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if names := wanted.get(tuple(w[k : k + n])):
                    hit |= {*range(k, k + n)}
                    found |= names
        out[i] = (len(w), len(hit), len(found), sha(",".join(sorted(found))), len(hit) > 0 and 20 * len(hit) >= len(w))
    return out


def quality(docs):
    out = {}
    for i, t in docs:
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        lines = [x for x in t.split("\n") if x.strip(BLANKS)]
        grams = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        count = Counter(grams)
        again = {k + j for k, g in enumerate(grams) if count[g] > 1 for j in range(8)}
        failed = len(w) < 20 or 100 * len(again) > 30 * len(w)
        out[i] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again), failed)
    return out


def secrets(docs):
    kinds = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, lambda m: len(m[2]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 16),
        "hex": (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 32),
    }
    out = {}
    for i, t in docs:
        found = [(m.start(), n, k, m.end()) for n, (k, (p, flags, ok)) in enumerate(kinds.items()) for m in re.finditer(p, t or "", flags) if ok(m)]
        base = ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))
        out[i] = (*[sum(f[2] == k for f in found) for k in kinds], sha(base), base)
    return out


def sizes(docs):
    return {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in docs}
