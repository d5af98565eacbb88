"""Find credentials in texts: fixed patterns, and strings that zstandard cannot predict.

A string near a sensitive word (such as "token" or "credential") is a candidate. Its
novelty is the number of compressed bytes it adds to the text around it, with a dictionary
of common identifiers at hand. Names, paths and repeated values add next to nothing; a
random key adds about its own length. All copies of such a string are reported, wherever
they stand.
"""

from __future__ import annotations

import re
from functools import lru_cache

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import documents, lower_ascii, map_texts

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 8, 16, 32

SENSITIVE_WORDS = (*ASSIGN_WORDS, b"credential", b"private_key", b"privatekey", b"private key", b"auth_key", b"access_key", b"bearer ",
                   b"authorization", b"client_id", b"passphrase")
SENSITIVE = re.compile("|".join(re.escape(w.decode()) for w in SENSITIVE_WORDS), re.ASCII | re.IGNORECASE)
# Characters of the shortest candidate.
HEAD = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{HEAD},}}")
# A candidate starts within so many characters behind a sensitive word or another novel string,
# so all lines of a key are reached.
REACH = 80
# What is left of a key in the last line of its block.
LAST_LINE = re.compile(r"(?:\s|\\[nr])+([A-Za-z0-9+/=]{1,15})(?:\s|\\[nr])+-----END")
# Characters around a candidate that may explain it.
SURROUNDING = 400
# Compressed bytes per character from which a candidate counts as random.
NOVELTY = 0.7

# Names and values that are common in code and settings.
IDENTIFIERS = (
    "access_key access_token api_key application authentication authorization background certificate char class client_id "
    "client_secret config configuration connection const container content-type credential credentials database default "
    "description development environment example export false filename function getElementById host https://www. http://localhost:8080/ "
    "identifier implementation import index information interface internal javascript length localhost message namespace null "
    "organization package parameter password passphrase permission placeholder private_key production properties public_key request response "
    "return secret service session signature source static string subscription template test_password timestamp token true undefined "
    "username utf-8 value variable version your_api_key_here your-secret-key-here changeme password123 "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 00000000000000000000000000000000 xxxxxxxxxxxxxxxxxxxxxxxx ----------------")


# Pairs of letters that are common in words; random letters hold few of them.
LETTER_PAIRS = frozenset(
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur "
    "ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh "
    "ir su id os iv ia am fi ci vi pl ig tu ev ld ry mp fe bl ab gh ty op wo sa ay ex ke fr oo av ag if ap gr od bo sp rd do uc bu ei ov by rm ep tt oc fa "
    "ef cu rn sc gi da yo cr cl du ga qu ue ff ba ey ls va um pp ua up lu go ht ru ug ds lt pi rc rr eg au ck ew mu br bi pt ak pu ui rg ib tl ny ki rk ys".split())
# Share of such pairs from which a string of letters counts as words.
WORDLIKE = 0.65


def _is_words(string: str) -> bool:
    """Whether a string without digits reads as words, such as the name of a class or a path."""
    pairs = [a + b for part in re.findall(r"[a-z]+", string.lower()) for a, b in zip(part[:-1], part[1:], strict=True)]
    return not re.search(r"[0-9]", string) and sum(p in LETTER_PAIRS for p in pairs) >= WORDLIKE * len(pairs)


@lru_cache(1)
def _compressor() -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    # The frame header is the same for both sizes that are compared; level 19 finds short matches.
    return zstandard.ZstdCompressor(level=19, dict_data=words, write_content_size=False)


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes per character that ``text[start:end]`` adds to the text around it."""
    own, size = text[start:end], _compressor().compress
    # Its own copies explain nothing: a key is no less random for being used twice.
    around = "\n".join(side.replace(own, "") for side in (text[max(0, start - SURROUNDING):start], text[end:end + SURROUNDING])).encode()
    return (len(size(around + b"\n" + own.encode())) - len(size(around))) / (end - start)


def _novel_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each novel string near a sensitive word and of all its copies, in order."""
    spans, strings, seen, ahead = set(), set(), 0, CANDIDATE.search(text)
    for word in SENSITIVE.finditer(text):
        limit, seen = word.end() + REACH, max(word.end(), seen)
        while ahead:
            if ahead.start() < seen:
                ahead = CANDIDATE.search(text, seen)
                continue
            if ahead.start() > limit:
                break
            seen = ahead.end()
            if ahead[0] in strings or not _is_words(ahead[0]) and novelty(text, *ahead.span()) >= NOVELTY:
                spans.add(ahead.span())
                strings.add(ahead[0])
                limit = seen + REACH
                if rest := LAST_LINE.match(text, seen):
                    spans.add(rest.span(1))
    apart: list[tuple[int, int]] = []
    for start, end in sorted(spans | _copies(text, strings)):
        if apart and start < apart[-1][1]:
            apart[-1] = apart[-1][0], max(end, apart[-1][1])
        else:
            apart.append((start, end))
    return apart


def _copies(text: str, strings: set[str]) -> set[tuple[int, int]]:
    """Where ``strings`` stand in ``text``, also as parts of longer ones."""
    if not strings:
        return set()
    # Looked up by their first characters, so the search is as fast for many strings as for one.
    by_head, out = {}, set()
    for string in sorted((s.lstrip("=") for s in strings), key=len, reverse=True):
        by_head.setdefault(string[:HEAD], []).append(string)
    for run in CANDIDATE.finditer(text):
        at = run.start()
        while at + HEAD <= run.end():
            found = next((s for s in by_head.get(text[at:at + HEAD], ()) if text.startswith(s, at)), None)
            if found:
                out.add((at, at + len(found)))
            at += len(found or "x")
    return out


_HEX_OR_BLANK = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))


def find_spans(value: bytes | None) -> list[tuple[int, int, int]]:
    """Start, kind (as a place in ``KINDS``) and end of each secret, in order; positions count characters."""
    if not value:
        return []
    # Searching for fixed bytes is far cheaper than the patterns, and most texts hold none.
    low = lower_ascii(value)
    sensitive = any(w in low for w in SENSITIVE_WORDS)
    access, hexes = b"AKIA" in value, b"x" * MIN_HEX in value.translate(_HEX_OR_BLANK)
    if not (sensitive or access or hexes):
        return []
    text, out = value.decode("utf-8", "replace"), []
    if sensitive:
        out += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    if access:
        out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    if hexes:
        out += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= MIN_HEX]
    if sensitive:
        known, at = sorted((a, b) for a, _, b in out), 0
        for start, end in _novel_spans(text):
            while at < len(known) and known[at][1] <= start:
                at += 1
            if at == len(known) or known[at][0] >= end:
                out.append((start, 3, end))
    return sorted(out)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets``: kind, start and end (exclusive, in characters) of each, ordered by start and kind.

    Null and empty texts hold none. Every text is searched as a whole.
    """
    def search(texts: list[bytes | None]) -> dict:
        return {"secrets": [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t)] for t in texts]}

    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return map_texts(given, search, "secrets array<struct<kind:string,start:int,end:int>>")


def redact(text: bytes | None, mask: str = "[secret]") -> str | None:
    """``text`` with each secret replaced by ``mask``; overlapping secrets share one."""
    if text is None:
        return None
    value, out, at = text.decode("utf-8", "replace"), [], 0
    for start, _, end in find_spans(text):
        if start >= at:
            out += [value[at:start], mask]
        at = max(at, end)
    return "".join([*out, value[at:]])


def run_secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document of a corpus, counted and listed."""
    found = find_secrets(documents(spark, source_dir))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
