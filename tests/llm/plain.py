"""The same results worked out in plain Python, without any index, to compare small tables with."""

import math
import re
from collections import Counter


def personal_spans(text):
    """Plain spans by kind, as (kind, start, end)."""
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        if 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def without_repeats(rows, length):
    """doc_id, bytes, removed bytes, removed runs and what is kept, for rows of (doc_id, text)."""
    first = {}
    texts = [(doc, (text or "").encode()) for doc, text in rows]
    for doc, text in texts:
        for i in range(len(text) - length + 1):
            s = text[i:i + length]
            if doc is not None and doc <= first.get(s, doc):
                first[s] = doc
    out = []
    for doc, text in texts:
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if doc is not None and first[text[i:i + length]] < doc:
                gone[i:i + length] = b"\1" * length
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(text)))
        out.append((doc, len(text), sum(gone), runs, bytes(c for c, g in zip(text, gone) if not g)))
    return out


def shingles(text, size=5):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def near_groups(rows, percent=75):
    """doc_id, number of shingles and smallest linked doc_id, for rows of (doc_id, text)."""
    sets = {doc: shingles(text) for doc, text in rows}
    where = {}
    for doc, s in sets.items():
        for x in s:
            where.setdefault(x, []).append(doc)
    group = {doc: doc for doc in sets}

    def root(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for doc, s in sets.items():
        for other in {o for x in s for o in where[x] if o > doc}:
            if 100 * len(s & sets[other]) >= percent * len(s | sets[other]):
                a, b = sorted((root(doc), root(other)))
                group[b] = a
    return sorted((doc, len(s), root(doc)) for doc, s in sets.items())


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def contamination(docs, items, size=10):
    """doc_id, words, words hit and items found, for rows of (id, text)."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - size + 1, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out.append((doc, len(w), len(hit), sorted(found)))
    return out


def katz_scores(training, texts):
    """``(n_tokens, n_known, base_score, score)`` of each text; checks that every context's probabilities add up to one."""
    def tokens(text):
        return re.findall("[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + [None]

    def keep(counts):
        n = Counter(counts.values())
        trusted = 6 * n[6] / n[1] if n[1] else 1
        shares = {}
        for r in range(1, 6):
            share = ((r + 1) * n[r + 1] / (r * n[r]) - trusted) / (1 - trusted) if n[r] and trusted != 1 else 1
            shares[r] = share if 0 < share < 1 else 1 - 0.5 / r
        return lambda c: shares.get(c, 1)

    words = Counter(t for text in training for t in tokens(text))
    total, known = sum(words.values()), len(words)
    kept = keep(words)
    freed = total - sum(kept(c) * c for c in words.values())
    whole = total if freed else total + 1
    alone = {w: kept(c) * c / whole for w, c in words.items()}
    unseen = 1 - sum(alone.values())
    common = set(words)

    def group(w):
        return w if w in common else "RARE"  # upper case, so no word

    by_group = {w: alone[w] for w in common}
    by_group["RARE"] = 1 - sum(by_group.values())
    pairs = Counter((group(a), group(b)) for text in training for a, b in zip([None, *tokens(text)], tokens(text)))
    kept = keep(pairs)

    def after(a):
        seen = {b: c for (x, b), c in pairs.items() if x == a}
        if not seen:
            return by_group
        count, held = sum(seen.values()), sum(kept(c) * c for c in seen.values())
        whole = held if len(seen) == len(by_group) else count if held < count - 1e-9 else count + 1
        rest = 1 - sum(p for b, p in by_group.items() if b in seen)
        return {b: kept(seen[b]) * seen[b] / whole if b in seen else (1 - held / whole) * p / rest for b, p in by_group.items()}

    chances = {a: after(a) for a in by_group}
    assert all(abs(sum(p.values()) - 1) < 1e-9 for p in chances.values())
    out = []
    for text in texts:
        found = tokens(text)
        score = sum(math.log10(chances[group(a)][group(b)]) + (0 if b in common else math.log10(alone.get(b, unseen) / by_group["RARE"]))
                    for a, b in zip([None, *found], found))
        base = sum(math.log10((words[t] + 0.1) / (total + 0.1 * (known + 1))) for t in found)
        out.append((len(found), sum(t in words for t in found), base, score))
    return out


def periodic_runs(words, repeats, shortest):
    """``(start, length, period)`` of every maximal run, from its definition."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, end + period - p)) for p in range(1, period))
            if end > start and length >= max(shortest, repeats * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def hard_negatives(rows, is_anchor, positives=5, negatives=3):
    """``rows`` are ``(id, integer vector, label)``; every anchor is compared with every row."""
    out = []
    for i, v, label in rows:
        if is_anchor(i):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in rows)
            for p, j, _ in [s for s in scores if s[2] == label and s[1] != i][:positives]:
                window = [(n, k) for n, k, other in scores if other != label and 50 * -p <= 100 * -n <= 95 * -p]
                out += [(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(window[:negatives], 1)]
    return sorted(out)
