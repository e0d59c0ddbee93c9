"""Personal data in texts, plain or disguised, as spans of the original characters.

Plain identifiers (e-mail and IP addresses, payment cards, phone numbers) are
found by pattern.  Disguised ones are found in a normalised copy of the text:
look-alike characters become ASCII, spelled digits become digits, and "at" and
"dot" in words or brackets become ``@`` and ``.``.  The normaliser remembers
which source characters each output character came from, so every finding is
reported, and can be masked, in the text as it was written.

Rows are independent: there is no shuffle and nothing is gathered.  A null text
counts as empty and has no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = digits[-2::-2]
    return (sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    # Anchored on the @ and extended to the left, so long runs of letters are read once.
    free = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            free = m.end()
            yield "email", start, free


def _ips(text: str) -> Iterator[Span]:
    for m in _DOTTED.finditer(text):
        parts, at = m[0].split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield "ip", at, end
            at = end + 1


def _cards(text: str) -> Iterator[Span]:
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", m.start(), m.end()


def _phones(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            yield "phone", m.start(), m.end()


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by kind in the order of ``KINDS``, then by start."""
    return [*_emails(text), *_ips(text), *_cards(text), *_phones(text)]


#: Letters of other alphabets that look like ASCII ones.
LOOKALIKES = {
    "а": "a", "с": "c", "е": "e", "о": "o", "р": "p", "х": "x", "у": "y", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d",
    "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "К": "K", "М": "M", "О": "O", "Р": "P", "Т": "T", "Х": "X",
    "α": "a", "ο": "o", "ρ": "p", "ν": "v", "Α": "A", "Β": "B", "Ε": "E", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M",
    "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Χ": "X", "Ζ": "Z",
    "․": ".", "。": ".", "‐": "-", "‑": "-", "‒": "-", "–": "-", " ": " ", " ": " ",
}
_TO_ASCII = str.maketrans(LOOKALIKES | {chr(c): chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
                          | {chr(zero + d): str(d) for zero in (0x660, 0x6F0, 0x966) for d in range(10)})

#: English digit words; "plus" opens an international number.
SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9", "plus": "+"}

_WORD = "|".join(SPELLED)
_ALIKE = re.compile(f"[{re.escape(''.join(map(chr, _TO_ASCII)))}]")
_SPELLED_RUN = re.compile(rf"\b(?:{_WORD})(?:[ ,.-]{{1,2}}(?:{_WORD}|[0-9]))+\b")
_SPELLED_DIGIT = re.compile(rf"{_WORD}|[0-9]")
#: A run of digits in words holds one of these; most texts hold none and are not searched further.
_SPELLED_HINTS = ("zero", "two", "three", "four", "five", "six", "seven", "eight", "nine", "one-", " one ", "one,")
#: Each starts with a literal or a few characters, which keeps the search fast.
_DISGUISES = (
    (re.compile(r"[\[({<] ?at ?[\])}>]"), "@"), (re.compile(r"[\[({<] ?dot ?[\])}>]"), "."),
    (re.compile(r" at (?=[a-z0-9-]+(?: dot | ?[\[({<] ?dot))"), "@"), (re.compile(r" dot (?=[a-z0-9])"), "."),
    (re.compile(r"_at_(?=[a-z0-9])"), "@"), (re.compile(r"_dot_(?=[a-z0-9])"), "."))


def _disguises(text: str) -> list[tuple[int, int, str]]:
    """Disguised pieces of a lower-case text: where they are, and the sign they stand for ('' for digits)."""
    found = []
    for pattern, sign in _DISGUISES:
        for m in pattern.finditer(text):
            a, z = m.span()
            if text[a] in "[({<":  # spaces around brackets belong to the disguise
                a, z = a - (text[a - 1:a] == " "), z + (text[z:z + 1] == " ")
            found.append((a, z, sign))
    if any(h in text for h in _SPELLED_HINTS):
        found += [(*m.span(), "") for m in _SPELLED_RUN.finditer(text)]
    return sorted(found)


def _lower(text: str) -> str:
    """Lower case without changing any position."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


class Normalised:
    """A text without disguises, and where each of its characters came from."""

    def __init__(self, text: str) -> None:
        plain = text.translate(_TO_ASCII) if not text.isascii() and _ALIKE.search(text) else text
        self.changed = plain is not text
        out: list[str] = []
        self._at: list[int] = []      # where a piece starts here ...
        self._source: list[tuple[int, int, bool]] = []  # ... its source range, and whether it was copied
        length = done = 0

        def put(piece: str, start: int, end: int, copied: bool) -> None:
            nonlocal length
            if piece:
                out.append(piece)
                self._at.append(length)
                self._source.append((start, end, copied))
                length += len(piece)

        low = _lower(plain)
        for a, z, sign in _disguises(low):
            if a < done:
                continue
            self.changed = True
            put(plain[done:a], done, a, True)
            if sign:
                put(sign, a, z, False)
            else:
                for d in _SPELLED_DIGIT.finditer(low, a, z):
                    put(SPELLED.get(d[0], d[0]), *d.span(), False)
            done = z
        put(plain[done:], done, len(plain), True)
        self.text = "".join(out)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source characters of a range of this text."""
        first, last = bisect_right(self._at, start) - 1, bisect_right(self._at, end - 1) - 1
        a, _, copied = self._source[first]
        _, z, copied_too = self._source[last]
        return (a + start - self._at[first] if copied else a,
                self._source[last][0] + end - self._at[last] if copied_too else z)


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only the normalised text shows; none overlaps a plain one or another."""
    normal = Normalised(text)
    if not normal.changed:
        return []
    taken = sorted((a, z) for _, a, z in plain)
    found = []
    for kind, start, end in plain_spans(normal.text):
        a, z = normal.source(start, end)
        i = bisect_right(taken, (a, z))
        if (i == 0 or taken[i - 1][1] <= a) and (i == len(taken) or taken[i][0] >= z):
            taken.insert(i, (a, z))
            found.append((kind, a, z))
    return found


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])


def _ordered(text: str | None) -> list[dict]:
    plain = plain_spans(text or "")
    both = [(s, False) for s in plain] + [(s, True) for s in disguised_spans(text or "", plain)]
    both.sort(key=lambda x: (KINDS.index(x[0][0]), x[0][1]))
    return [{"kind": k, "start": a, "end": z, "disguised": d} for (k, a, z), d in both]


def personal_data_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end, disguised).

    Positions count characters, ends are exclusive; spans come by kind (email, ip, card, phone),
    then by start.  A null id is kept; other columns are neither read nor returned.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array([_ordered(t.as_py()) for t in batch.column(1)], pa.list_(_SPAN))
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["id", "spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(search, f"id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>")
    return found.withColumnRenamed("id", id_column)


def mask(text: str) -> str:
    """The text with every identifier replaced by its kind in angle brackets."""
    plain = plain_spans(text)
    out, done = [], 0
    for kind, a, z in sorted([*plain, *disguised_spans(text, plain)], key=lambda s: (s[1], -s[2])):
        if a >= done:
            out += [text[done:a], f"<{kind.upper()}>"]
        done = max(done, z)
    return "".join([*out, text[done:]]) if out else text


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns with personal data masked in the text; a null text stays null."""
    place = docs.columns.index(text_column)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(place)
            new = pa.array([t if t is None else mask(t) for t in old.to_pylist()], old.type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:place], new, *batch.columns[place + 1:]], schema=batch.schema)

    return docs.mapInArrow(rewrite, docs.schema)


def digest_spans(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts of plain spans per kind, a digest of the plain ones and the list of all, as text."""
    plain = F.filter("spans", lambda s: ~s["disguised"])
    listed = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    return found.select(id_column, *(count(k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
