"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_texts
from quarry.session import read_table

# An address is found by its part before the @, so a long run without one is read only once.
MAILBOX = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+(?=@)")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)\b", re.ASCII)
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})[\x20/-][0-9]{3,4}[\x20-][0-9]{3,4}(?![0-9.-])")
SOCIAL = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# How many characters before and after a span are read for words that support or weaken it.
NEARBY = 40
SUPPORT, WEAKEN = 0.3, 0.3
AGAINST = re.compile(r"\b(?:order|invoice|version|isbn|serial|ticket|bestellung|commande|pedido)\b", re.IGNORECASE)
LEAST_SCORE = 0.6
PATTERN_KINDS = ("email", "ip", "card", "phone")


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers: every second digit from the right counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """The checksum of account numbers: country and check digits go last, letters count from 10."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for mailbox in MAILBOX.finditer(text) if "@" in text else ():
        start = max(mailbox.start(), done)
        domain = DOMAIN.match(text, mailbox.end() + 1)
        if domain and start < mailbox.end():
            done = domain.end()
            yield start, done


def _matches(pattern: re.Pattern, confirm: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if confirm(m[0]))


def _small_parts(address: str) -> bool:
    parts = [part.lstrip("0") for part in address.split(".")]
    return all(len(part) < 4 and int(part or 0) < 256 for part in parts)


def _card_number(number: str) -> bool:
    digits = _digits(number)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    # A match may run on into capital words that follow; groups are dropped until the checksum holds.
    for m in IBAN.finditer(text):
        number = m[0]
        while len(number.replace(" ", "")) >= 15:
            if passes_mod_97(number.replace(" ", "")):
                yield m.start(), m.start() + len(number)
                break
            number = number.rpartition(" ")[0]


# Kind: how spans are found and confirmed, their score alone, and the words that support them.
FINDERS = {
    "email": (_emails, 0.9, r"e-?mail|contact|write|kontakt|correo|courriel"),
    "ip": (_matches(IP, _small_parts), 0.6, r"ip|host|server|address|adresse"),
    "card": (_matches(CARD, _card_number), 0.8, r"card|visa|mastercard|credit|karte|carte|tarjeta"),
    "phone": (_matches(PHONE, lambda number: 8 <= len(_digits(number)) <= 15), 0.8, r"tel|phone|call|fax|mobile|telefon"),
    "iban": (_ibans, 0.9, r"iban|account|bank|konto|compte|cuenta"),
    "local_phone": (
        _matches(LOCAL_PHONE, lambda number: 8 <= len(_digits(number)) <= 13),
        0.4,
        r"tel|phone|call|fax|mobile|telefon|t[ée]l[ée]phone|tel[ée]fono",
    ),
    "social": (_matches(SOCIAL, lambda number: True), 0.5, r"ssn|social\ssecurity"),
}
FOUND = [
    (kind, find, alone, re.compile(rf"\b(?:{words})\b", re.IGNORECASE)) for kind, (find, alone, words) in FINDERS.items()
]


def find_personal_data(text: str) -> list[tuple[str, int, int, float]]:
    """Spans ``(kind, start, end, score)`` of one text, by kind and then by place.

    Emails, IP addresses, card numbers and international phone numbers are always
    reported. Account numbers, local phone numbers and social security numbers need a
    score of 0.6 and must not overlap what was found before them.
    """
    spans: list[tuple[str, int, int, float]] = []
    for kind, find, alone, words in FOUND:
        for start, end in find(text):
            before, after = text[max(0, start - NEARBY) : start], text[end : end + NEARBY]
            score = alone
            if words.search(before) or words.search(after):
                score += SUPPORT
            if AGAINST.search(before) or AGAINST.search(after):
                score -= WEAKEN
            score = round(min(1.0, max(0.0, score)), 2)
            if kind not in PATTERN_KINDS and (score < LEAST_SCORE or any(s < end and start < e for _, s, e, _ in spans)):
                continue
            spans.append((kind, start, end, score))
    return spans


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def scan_personal_data(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``spans`` of personal data in every whole text, counted in code points, the end exclusive.

    A NULL or empty text has none. Repeated ids give one row each.
    """

    def work(texts: list[str]) -> dict[str, object]:
        names = ("kind", "start", "end", "score")
        return {"spans": pa.array([[dict(zip(names, s)) for s in find_personal_data(text)] for text in texts], SPANS)}

    schema = "spans array<struct<kind:string,start:int,end:int,score:double>>"
    return map_texts(docs, work, schema, id_column=id_column, text_column=text_column)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per pattern, and where all of it stands."""
    found = scan_personal_data(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("spans", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select(
        "doc_id",
        *(count(kind) for kind in PATTERN_KINDS),
        F.sha2(listed(patterns), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )
