"""The corpus steps' results worked out by plain loops, to compare with."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def folded(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def contamination(docs, items, size=10):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    owners = defaultdict(set)
    for item, text in items:
        words = word.findall(folded(text))
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            owners[tuple(words[i:i + n])].add(str(item))
    sizes, out = {len(k) for k in owners}, {}
    for doc, text in docs:
        words, hit, found = word.findall(folded(text)), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if items := owners.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= items
        out[doc] = (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    return out


def tokens(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    out, start = {}, 0
    for doc, text in sorted(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        out[doc] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    return out


def components(docs, size=3, percent=90):
    sets, having = {}, defaultdict(list)
    for doc, text in docs:
        words = SPACED.findall(folded(text))
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        for x in sets[doc]:
            having[x].append(doc)
    root = {doc: doc for doc in sets}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for doc, own in sets.items():
        for other, n in Counter(o for x in own for o in having[x] if o < doc).items():
            if 100 * n >= percent * (len(own) + len(sets[other]) - n):
                a, b = sorted((find(doc), find(other)))
                root[b] = a
    return {doc: (len(own), find(doc)) for doc, own in sets.items()}


def quality(docs):
    out = {}
    for doc, text in docs:
        text, places, repeated = text or "", defaultdict(list), set()
        words = SPACED.findall(text)
        for i in range(len(words) - 4):
            places[tuple(words[i:i + 5])].append(i)
        for at in places.values():
            if len(at) > 1:
                repeated.update(k for i in at for k in range(i, i + 5))
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        out[doc] = (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated),
                    len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    return out


def shared_lines(docs):
    def key(line):
        return folded(line.strip(" \t\n\x0b\f\r"))

    having = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                having[key(line)].add(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc == min(having.get(key(x), {doc}))]
        out[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def secrets(docs):
    assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    out = {}
    for doc, text in docs:
        text = text or ""
        found = [[(m.start(), 0, "assign", m.end()) for m in assigned.finditer(text) if len(m[2]) >= 6],
                 [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
        out[doc] = (*map(len, found), sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(sum(found, [])))))
    return out


def urls(pages, rules, unwanted):
    def parts(url):
        rest = (url or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        return folded(host), path

    sites = {host for _, url in pages for host in [parts(url)[0]] if set(re.split("[.-]", host)) & set(unwanted)}
    for page, url in pages:
        host, path = parts(url)
        names = host.split(".")
        above = {".".join(names[i:]) for i in range(len(names))}
        fits = [r for r in rules if r.partition("/")[0] in above and path.startswith("/" + r.partition("/")[2])]
        best = max(fits, key=len, default=None)
        yield page, host, path, best, rules[best] if best else "block" if above & sites else "allow"
