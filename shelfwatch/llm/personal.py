"""Personal data in texts, found by patterns and by labelers that vote on less certain spans.

Email addresses, IP addresses, card and phone numbers of a strict form are always personal data.
Other candidates (local phone numbers, identity numbers, bank accounts, spelled-out addresses) are
decided by weak supervision.  Three labelers, each free to abstain, vote on every candidate and
strict span: one on its form, one by lists of known codes, one by the words before it.  No span
has a true label; expectation-maximisation over the counted vote patterns estimates how reliable
each labeler is and how probable each span, and these probabilities train the final classifier.

Texts never leave Spark's own expressions.  Only counts per vote pattern reach the driver: at most
27 votes for each kind and length class.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfwatch.llm.expressions import let, matches, scan

#: Strict kinds, in the order of reports.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Candidates that need the labelers' votes.
LOOSE = {
    "local_phone": r"(?<![0-9+.(-])(?<![0-9][\x20)])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "spelled_email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{2,64}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z]{2,10}){1,3}",
}
KINDS = [*STRICT, *LOOSE]

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: What the form labeler takes for sound and for unsound.
_SOUND = {
    "email": (r"^[A-Za-z0-9][^@]{0,63}@[^@]+\.[A-Za-z]{2,24}$", r"^[._%+-]|\.\.|\.[0-9]+$"),
    "ip": (r"^[1-9][0-9]*\.", r"^0"),
    "card": (r"^[3-6]", r"^0|^([0-9])\1+$"),
    "phone": (r"^\+[1-9][0-9]{0,2}[\x20(.-]", r"^\+0"),
    "local_phone": (r"^\(?[2-9][0-9]{2}\)?[\x20.-][2-9]", r"^\(?[01]"),
    "identity": (r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)", r"^(?:000|666|9)|-00-|-0000$"),
    "account": (r"^[A-Z]{2}[0-9]{2}.*[0-9]{6}", r"[A-Z]{8}"),
    "spelled_email": (r"[A-Za-z]{2,10}$", r"^[._-]"),
}
#: Known codes: top-level domains, first octets of public networks, card issuers, calling codes,
#: area codes of one country and countries with bank account numbers of this form.
_KNOWN = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|nl|ch|at|be|eu|us|ca)$",
    "ip": r"^(?!10\.|127\.|0\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "local_phone": r"^\(?(?:20[1-9]|21[2-9]|30[1-9]|31[0-9]|40[1-9]|41[0-9]|50[1-9]|61[0-9]|70[1-8]|80[0-8]|90[1-9])",
    "identity": r"^[0-7]",
    "account": r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "spelled_email": r"(?i)(?:com|org|net|edu|de|fr|es|it|uk)$",
}
#: Words before a span that speak for it, and words that speak for an ordinary number.
_FOR = r"(?i)(?:e-?mail|mail|contact|write|address|adresse|correo|phone|call|tel|fax|mobile|ssn|social|card|credit|visa|iban|account|konto|compte|cuenta|ip|host)\W{0,3}(?:\w+\W+){0,2}$"
_AGAINST = r"(?i)(?:version|isbn|issn|order|part|model|serial|page|section|example|invoice)\W{0,3}(?:\w+\W+)?$"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(values, lambda v, i: F.when(i % 2 == 0, v).when(v > 4, 2 * v - 9).otherwise(2 * v))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _voted(kind: str, spans: Column) -> Column:
    """Spans of one kind with the labelers' votes: 1 for, 0 against, null for none."""
    sound, unsound = _SOUND[kind]

    def row(s: Column) -> Column:
        found = s["found"]
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.when(found.rlike(unsound), 0).when(found.rlike(sound), 1).alias("form"),
            F.when(found.rlike(_KNOWN[kind]), 1).otherwise(0).alias("known"),
            F.when(s["before"].rlike(_AGAINST), 0).when(s["before"].rlike(_FOR), 1).alias("context"),
            F.least(F.floor(F.length(found) / 8), F.lit(4)).cast("int").alias("size"),
        )

    return F.transform(F.filter(spans, lambda s: _valid(kind, s["found"])), row)


#: What every match of a kind holds, so that most texts need no search for it.
_HOLDS = {"email": "@", "ip": ".", "phone": "+", "identity": "-", "spelled_email": "at"}


def candidates(text: Column) -> Column:
    """All strict spans and candidates of a text, by kind and start, with their votes."""
    none = "array<struct<kind:int,start:bigint,end:bigint,form:int,known:int,context:int,size:int>>"
    digits, bracket = text.rlike("[0-9]"), text.rlike(r"[(\[]at[)\]]")

    def found(kind: str, pattern: str) -> Column:
        possible = text.contains(_HOLDS.get(kind, "")) & (F.lit(True) if kind == "email" else bracket if kind == "spelled_email" else digits)
        return F.when(possible, _voted(kind, matches(text, pattern))).otherwise(F.array().cast(none))

    return F.concat(*[found(kind, pattern) for kind, pattern in (STRICT | LOOSE).items()])


def reliabilities(patterns: Iterable[Row], passes: int = 50) -> tuple[dict[int, float], list[dict]]:
    """Expectation-maximisation over counted vote patterns.

    Labelers are taken to err independently of each other.  Returns the share of true spans by kind
    and, for each labeler, how often it votes 1 on true (1) and on false (0) spans.  All start as
    right in 4 of 5 cases, and one true and one false span of each kind are added to the counts.
    """
    patterns = list(patterns)
    prior = defaultdict(lambda: 0.5)
    rate = [{1: 0.8, 0: 0.2} for _ in range(3)]
    for _ in range(passes):
        true, total = defaultdict(lambda: 1.0), defaultdict(lambda: 2.0)
        votes = [{1: [0.8, 1.0], 0: [0.2, 1.0]} for _ in range(3)]
        for p in patterns:
            chance = posterior(prior[p.kind], rate, (p.form, p.known, p.context))
            true[p.kind] += chance * p.n
            total[p.kind] += p.n
            for seen, vote in zip(votes, (p.form, p.known, p.context), strict=True):
                if vote is not None:
                    for truth, weight in ((1, chance * p.n), (0, (1 - chance) * p.n)):
                        seen[truth][0] += weight * vote
                        seen[truth][1] += weight
        prior.update({kind: true[kind] / total[kind] for kind in true})
        rate = [{truth: ones / every for truth, (ones, every) in seen.items()} for seen in votes]
    return dict(prior), rate


def posterior(prior: float, rate: list[dict], votes: tuple) -> float:
    """Chance that a span is true, given its votes."""
    odds = math.log(prior / (1 - prior))
    for r, vote in zip(rate, votes, strict=True):
        if vote is not None:
            odds += math.log(r[1] / r[0]) if vote else math.log((1 - r[1]) / (1 - r[0]))
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def train(spans: DataFrame) -> set[tuple]:
    """Classes of spans (kind, three votes, size) that the final classifier takes for personal data.

    The classifier weighs the votes by the labelers' reliabilities and adds what the probabilities
    from the votes say about spans of the same kind and size.
    """
    patterns = spans.groupBy("kind", "form", "known", "context", "size").agg(F.count("*").alias("n")).collect()
    prior, rate = reliabilities(patterns)
    chances = [posterior(prior[p.kind], rate, (p.form, p.known, p.context)) for p in patterns]
    sizes = defaultdict(lambda: [1.0, 2.0])
    for p, chance in zip(patterns, chances, strict=True):
        sizes[p.kind, p.size][0] += chance * p.n
        sizes[p.kind, p.size][1] += p.n
    return {
        (p.kind, p.form, p.known, p.context, p.size)
        for p in patterns
        if posterior(sizes[p.kind, p.size][0] / sizes[p.kind, p.size][1], rate, (p.form, p.known, p.context)) > 0.5
    }


def find_personal(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: array of ``kind``, ``start``, ``end`` by kind and start.

    Kinds are those of ``KINDS``; places count code points from 0 and ``end`` is exclusive.  Strict
    spans are always reported, candidates if the classifier takes them and no strict span overlaps
    them.  ``docs`` needs ``text``; a null or empty text has no spans, and all columns and rows are
    kept.  A column called ``spans`` is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    taken = train(docs.select(F.inline(candidates(text))))

    def key(s: Column) -> Column:
        return F.concat_ws(",", *[F.coalesce(s[name].cast("string"), F.lit("-")) for name in ("kind", "form", "known", "context", "size")])

    accepted = F.array(*[F.lit(",".join("-" if x is None else str(x) for x in cell)) for cell in sorted(taken, key=str)]).cast("array<string>")
    strict = len(STRICT)

    def decided(spans: Column) -> Column:
        firm = F.filter(spans, lambda s: s["kind"] < strict)
        loose = F.filter(spans, lambda s: (s["kind"] >= strict) & F.array_contains(accepted, key(s)))
        free = let(firm, lambda f: F.filter(loose, lambda s: ~F.exists(f, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))))
        names = F.array(*[F.lit(kind) for kind in KINDS])
        return F.transform(F.concat(firm, free), lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    # A generated row is computed once, however often later steps name its column.
    return docs.drop("spans").select("*", F.inline(F.array(F.struct(let(candidates(text), decided).alias("spans")))))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as in ``<email>``.

    Spans that overlap become one, named for the first.  ``n_chars``, where there is such a column,
    is counted anew for changed texts.  All other columns stay as they are, whatever their names.
    """

    def cleaned(spans: Column) -> Column:
        ends = scan(F.transform(spans, lambda s: s["end"]), F.lit(0).cast("bigint"), lambda a, b: F.greatest(a, b))
        whole = F.length("text").cast("bigint")
        last = F.array_max(F.transform(spans, lambda s: s["end"]))

        def piece(s: Column, end: Column) -> Column:
            kept = F.substring("text", (end + 1).cast("int"), F.greatest(s["start"] - end, F.lit(0)).cast("int"))
            return F.when(s["start"] >= end, F.concat(kept, F.lit("<"), s["kind"], F.lit(">"))).otherwise(F.lit(""))

        return F.concat(F.array_join(F.zip_with(spans, ends, piece), ""), F.substring("text", (last + 1).cast("int"), whole.cast("int")))

    by_start = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text = F.when(F.size("spans") > 0, let(by_start, cleaned)).otherwise(F.col("text"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    found = find_personal(docs.select("text", row.alias("row")))
    out = found.select("row", text.alias("text"), (F.size("spans") > 0).alias("changed"))
    n_chars = F.when(F.col("changed"), F.length("text")).otherwise(F.col("row.n_chars") if "n_chars" in docs.columns else F.lit(0))
    new = {"text": F.col("text"), "n_chars": n_chars.cast("bigint")}
    return out.select([new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
