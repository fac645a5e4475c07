"""Personal data in text: exact patterns, and further spans that boosted trees pick from wide proposals."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkit.llm.boosted import fit_calibrated
from starkit.llm.corpus import sampled, stored

KINDS = ("email", "ip", "card", "phone")
# The exact patterns. Possessive repeats and the look-behind match the same spans as plain ones, in linear time.
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Wide patterns for the same data written otherwise.
NUMBER = re.compile(r"(?:\+|\((?=[0-9]{1,4}\)))?[0-9](?:[ ().-]{0,2}[0-9]){6,}+")
QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]{0,2}+(?: ?(?:\.|\[\.\]|\(\.\)) ?[0-9]{1,3}+){3}")
MASKED_AT = re.compile(r"[@\[({](?:(?<=@)|[Aa][Tt][\])}])")
MASKED_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:(?:\.| ?[\[({]dot[\])}] ?)[A-Za-z0-9-]++)+", re.IGNORECASE)
# Words that announce each kind of data, in the corpus languages.
HINTS = (
    re.compile(r"mail|contact|kontakt|correo", re.IGNORECASE),
    re.compile(r"\bip\b|server|host|address|adresse", re.IGNORECASE),
    re.compile(r"card|karte|carte|tarjeta|visa", re.IGNORECASE),
    re.compile(r"phone|tel|call|fax|mobil", re.IGNORECASE),
)
# Dates and amounts, which are written much like phone numbers.
DATE = re.compile(r"(?:19|20)[0-9]{2}[-./][01]?[0-9][-./][0-3]?[0-9]|[0-3]?[0-9][-./][0-3]?[0-9][-./](?:19|20)[0-9]{2}(?![0-9])")
AMOUNT = re.compile(r"[0-9]{1,3}(?:[. ][0-9]{3})+")
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _local_start(text: str, at: int, after: int) -> int:
    while at > after and text[at - 1] in LOCAL:
        at -= 1
    return at


def exact_spans(text: str) -> list[Span]:
    """``kind, start, end`` of each exact match, by kind and start; matches that fail their check are dropped."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        start, domain = _local_start(text, at, after), DOMAIN.match(text, at + 1)
        if domain and start < at:
            after = domain.end()
            found.append((0, start, after))
        at = text.find("@", max(at + 1, after))
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def proposals(text: str) -> Iterator[Span]:
    """Spans that might be personal data; they overlap, and one number is proposed as several kinds."""
    after = 0
    for m in MASKED_AT.finditer(text):
        at = m.start() - text.endswith(" ", after, m.start())
        start, domain = _local_start(text, at, after), MASKED_DOMAIN.match(text, m.end() + text.startswith(" ", m.end()))
        if domain and start < at:
            after = domain.end()
            yield 0, start, after
    yield from ((1, *m.span()) for m in QUAD.finditer(text))
    for m in NUMBER.finditer(text):
        digits = sum(map(str.isdigit, m[0]))
        if digits <= 19:
            yield 3, *m.span()
        if 12 <= digits <= 19:
            yield 2, *m.span()


def failed_checks(text: str, span: Span) -> list[bool]:
    """Which signs say that a proposal is something else.

    It is part of a longer word, or a mail address without a top domain; its digits are too few, too many or fail their
    check; it is a date, an amount or a value; it has fewer than three groups with signs between them, and no word
    announces a phone number.
    """
    kind, start, end = span
    own, before = text[start:end], text[max(0, start - 24) : start]
    if kind == 0:
        return [not re.search(r"[A-Za-z]{2}$", own), False, False, False]
    groups = re.findall(r"[0-9]+", own)
    digits = "".join(groups)
    inside = before[-1:].isalnum() or text[end : end + 1].isalnum()
    if kind == 1:
        return [inside, any(int(g) > 255 for g in groups), False, False]
    if kind == 2:
        return [inside, len(digits) < 13 or not luhn(digits), False, False]
    plain = len(groups) < 3 or max(map(len, groups)) < 2 or not re.search(r"[().-]", own)
    value = before[-1:] in tuple("$€£#=") or bool(DATE.match(own) or AMOUNT.fullmatch(own))
    return [inside, not 8 <= len(digits) <= 15, value, plain and not HINTS[3].search(before)]


def rewritten(kind: int, own: str) -> Iterator[tuple[str, str, bool]]:
    """A confirmed span in other forms: text before it, the form, and whether it still is personal data."""
    digits = "".join(c for c in own if c.isdigit())
    if kind == 0:
        local, domain = own.split("@")
        yield "", f"{local} [at] {domain}", True
        yield "", f"{local}(at){domain}", True
        yield "", f"{local} [at] {domain.replace('.', ' [dot] ')}", True
        yield "", f"{local}@{domain.replace('.', '[dot]')}", True
    elif kind == 1:
        for dot in ("[.]", "(.)", " . "):
            yield "", own.replace(".", dot), True
            yield "", dot.join(["999", *own.split(".")[1:]]), False
    elif kind == 2:
        for n in (13, 14, 15, 16):
            by_check = {luhn(number): number for number in (digits[: n - 1] + c for c in "0123456789")}
            for right, number in by_check.items():
                yield "", number, right
                yield "", f"{number[:4]}.{number[4:8]}.{number[8:12]}.{number[12:]}", right
                yield "", f"{number[:4]} {number[4:10]} {number[10:]}", right
    else:
        last = digits[-10:].rjust(10, "2")
        area, mid, end = last[:3], last[3:6], last[6:]
        yield "", own.lstrip("+"), True
        for form in (f"({area}) {mid}-{end}", f"{area}-{mid}-{end}", f"{area}.{mid}.{end}"):
            yield "", form, True
            yield "", f"{form}-{last}", False
        yield "phone ", last, True
        yield "phone ", f"{area} {mid} {end}", True
        yield "", last, False


def lessons(text: str, span: Span, known: set[Span]) -> Iterator[tuple[list[float], bool]]:
    """Features with labels that a proposal gives to learn from.

    Confirmed spans count in their other forms too, as long as these pass the checks, and proposals that fail one. Any
    other proposal may be personal data or not, so it teaches nothing.
    """
    kind, start, end = span
    failed = any(failed_checks(text, span))
    if failed or span in known:
        yield features(text, span), not failed
    if span in known:
        before, after = text[max(0, start - 24) : start], text[end : end + 1]
        for lead, form, right in rewritten(kind, text[start:end]):
            at = len(before) + len(lead)
            other, place = before + lead + form + after, (kind, at, at + len(form))
            yield features(other, place), right and not any(failed_checks(other, place))


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposal.

    A leading plus is not among them, so that the trees judge a phone number written without it
    by the rest of its format. Addresses of mail have no format of numbers: only their context counts.
    """
    kind, start, end = span
    own, before, after = text[start:end].lstrip("+") if kind else "", text[max(0, start - 24) : start], text[end : end + 1]
    digits = "".join(c for c in own if c.isdigit())
    groups = re.split(r"[^0-9]+", own.strip("()"))
    return [
        *(float(kind == k) for k in range(4)), float(len(digits)), float(len(groups)), float(max(map(len, groups))),
        float(own.count("(")), float(own.count("-")), float(own.count(".")), float(len(digits) >= 12 and luhn(digits)),
        float(all(g.isdigit() and int(g[:4]) < 256 for g in groups)), float(before[-1:].isalnum() or after.isalnum()),
        float(before[-1:] in "$€£#=" if before else False), float(bool(HINTS[kind].search(before))),
        float("[" in own or "(at" in own.lower()), *map(float, failed_checks(text, span)),
    ]


def _scan(docs: DataFrame, learn: bool) -> DataFrame:
    """Per document its exact spans, and the proposals with their features.

    To learn, these are the lessons of all proposals, with their labels; else the proposals that overlap no exact span.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            exact, proposed = [], []
            for value in b.column(1):
                text = value.as_py() or ""
                sure = exact_spans(text) if any(c in text for c in "@0123456789") else []
                known, taken = set(sure), sorted((s, e) for _, s, e in sure)
                rows, k, top = [], 0, 0
                for p in sorted(proposals(text), key=lambda p: p[1:]):
                    while k < len(taken) and taken[k][0] < p[2]:
                        top = max(top, taken[k][1])
                        k += 1
                    place = {"kind": p[0], "start": p[1], "end": p[2]}
                    if learn:
                        rows += [{**place, "personal": right, "features": x} for x, right in lessons(text, p, known)]
                    elif top <= p[1]:
                        rows.append({**place, "personal": None, "features": features(text, p)})
                exact.append([{"kind": a, "start": s, "end": e} for a, s, e in sure])
                proposed.append(rows)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(exact, spans), pa.array(proposed, wide)], ["doc_id", "exact", "proposed"]
            )

    span = [("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]
    spans = pa.list_(pa.struct(span))
    wide = pa.list_(pa.struct([*span, ("personal", pa.bool_()), ("features", pa.list_(pa.float64()))]))
    kind = docs.schema["doc_id"].dataType.simpleString()
    place = "kind:int,start:long,end:long"
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, exact array<struct<{place}>>, "
             f"proposed array<struct<{place},personal:boolean,features:array<double>>>"
    )


def found(docs: DataFrame, certainty: float = 0.9, max_rows: int = 20_000) -> DataFrame:
    """One row per document: ``doc_id, exact, added``, both arrays of ``kind, start, end``.

    Kinds number ``KINDS``; positions are code points, end exclusive, by kind and start. ``exact``
    are the matches of the exact patterns. Wide generators then propose further spans, and
    boosted trees give each a calibrated probability. They are taught on about ``max_rows`` documents at the most: by exact
    matches, also rewritten in other forms, against proposals that fail a check. Those of ``certainty`` or more are ``added``, the likeliest of
    each group of overlapping ones. Added spans overlap no exact span.

    A null text counts as empty and has no spans. Rows repeated under one doc_id each get a row.
    """
    taught = _scan(sampled(docs, "doc_id", max_rows), learn=True).select(
        F.explode("proposed").alias("p"), F.pmod(F.xxhash64("doc_id"), F.lit(4)).alias("fold")
    )
    model = fit_calibrated(taught.select(
        "p.features", F.col("p.personal").cast("double").alias("label"), (F.col("fold") == 3).alias("calibrate")
    ))
    scanned = stored(_scan(docs, learn=False).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    asked = scanned.select("row", F.explode("proposed").alias("p")).select("row", "p.kind", "p.start", "p.end", "p.features")
    likely = model.score(asked, "features", "score").filter(F.col("score") >= certainty)
    by_start = Window.partitionBy("row").orderBy("start", "end", "kind")
    apart = F.col("start") >= F.coalesce(F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    best = Window.partitionBy("row", "group").orderBy(F.desc("score"), "start", "end", "kind")
    added = (
        likely.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(by_start))
        .withColumn("place", F.row_number().over(best)).filter("place = 1")
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("added"))
    )
    return scanned.select("row", "doc_id", "exact").join(added, "row", "left").select(
        "doc_id", "exact", F.coalesce("added", F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")).alias("added")
    )
