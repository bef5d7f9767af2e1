"""Personal data in texts: mail addresses, IP addresses, card and phone numbers.

Well-formed spans are found by patterns and always count. Other spans only look
like personal data: numbers in a national form, disguised addresses, a card
number that touches another number. Nobody labels those, so several weak
labelers vote on every span, each of them often wrong or silent. Expectation
maximisation estimates from their agreement how far each can be trusted, and
with that how likely each span is personal. A classifier of what spans look
like learns from these estimates and decides.

Everything runs as Spark expressions; what the estimation reads is one count
for every combination of votes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.frames import stored, table, without

KINDS = ("email", "ip", "card", "phone")
#: Well-formed spans. Runs are matched whole and only from their start, so long runs take linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Spans that may be personal: disguised mail addresses, then disguised IP addresses, single card numbers and numbers in national forms.
LOOSE = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[{]at[)\]}] ?[A-Za-z0-9-]++(?:(?: ?[(\[{]dot[)\]}] ?|\.)[A-Za-z0-9-]++)++",
    r"[0-9(](?<![0-9+].)(?:(?<=[0-9])[0-9]{0,2}(?:[(\[{]\.[)\]}][0-9]{1,3}){3}|(?<=[0-9])[0-9]{3}(?:[ -]?[0-9]{4}){3}"
    r"|(?:(?<=\()[0-9]{2,5}\) ?|(?<=0)[0-9]{1,4}[ /-]|(?<=[0-9])[0-9]{2}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,5})(?![0-9])",
)
#: What a text must hold for a pattern to find anything; looking for these first spares most texts the rest.
NEEDED = {STRICT["email"]: "@", STRICT["phone"]: "[+]", LOOSE[0]: r"[(\[{]at[)\]}]"}
#: Words before a span that speak for personal data, and for other numbers.
PERSONAL_CUES = r"(?i)\b(?:call|phone|tel|telefon|mobile|fax|contact|kontakt|mail|email|e-mail|card|visa|mastercard|ip|host|write to)\b"
OTHER_CUES = r"(?i)\b(?:isbn|order|invoice|version|token|key|article|part|page|serial|ref|reference|license|no)\b|[$€£#=]\s*$"
#: Common endings of mail hosts, first digits of card issuers, and first parts of addresses that belong to no one.
HOST_ENDINGS = r"(?i)(?:com|org|net|edu|gov|io|info|uk|de|fr|es|it|nl|eu|ch|at)$"
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
NO_ONES = r"^(?:0|127|255|22[4-9]|23[0-9])[^0-9]"
VOTES = ("form", "check", "gazetteer", "context", "alone")
ROUNDS = 25
#: Buckets for the words before a span, and for its shape.
BUCKETS = 256
CHUNK = 512

_MARK, _OTHER = "\x01", "\x02"


def given(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value worked out once."""
    return F.transform(F.array(value), body)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda s, n: s + n)


def matches(text: Column, pattern: str) -> Column:
    """All matches in a text: start and end (code points, end exclusive), the match, and what stands around it.

    Matches are marked and the text is split at the marks. Starts are running
    totals of the lengths, kept per chunk so that very many matches stay cheap.
    """
    def from_pieces(p: Column) -> Column:
        chunks = F.sequence(F.lit(0), F.floor((F.size(p) - 1) / CHUNK).cast("int"))

        def found(lengths: Column, ahead: Column) -> Column:
            def one(i: Column) -> Column:
                chunk = F.floor(i / CHUNK).cast("int")
                start = F.get(ahead, chunk) + _total(F.slice(lengths, chunk * CHUNK + 1, i % CHUNK))
                return F.struct(start.alias("start"), (start + F.get(lengths, i)).alias("end"), F.get(p, i).alias("value"),
                                F.right(F.get(p, i - 1), F.lit(40)).alias("before"), F.left(F.get(p, i + 1), F.lit(1)).alias("after"))

            return F.transform(F.sequence(F.lit(1), F.size(p) - 2, F.lit(2)), one)

        return F.when(F.size(p) > 1, given(F.transform(p, F.length), lambda lengths: given(
            F.transform(chunks, lambda c: _total(F.slice(lengths, c * CHUNK + 1, CHUNK))), lambda sums: given(
                F.transform(chunks, lambda c: _total(F.slice(sums, F.lit(1), c))), lambda ahead: found(lengths, ahead)))))

    marked = F.regexp_replace(text, F.lit(pattern), F.lit(f"{_MARK}$0{_MARK}"))
    may = text.rlike(NEEDED.get(pattern, "[0-9]"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    return F.coalesce(F.when(may, given(F.split(marked, _MARK), from_pieces)), none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    turned = F.reverse(digits)
    doubled = F.translate(turned, "0123456789", "0246813579")
    place = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(place, F.lit(0), lambda s, i: s + F.when(i % 2 == 0, F.substring(doubled, i, 1)).otherwise(
        F.substring(turned, i, 1)).cast("int")) % 10 == 0


def well_formed(kind: str, value: Column) -> Column:
    """The conditions on a match beyond its pattern."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:[^0-9]+{part}){{3}}[^0-9]*$")
    size = F.length(_digits(value))
    return size.between(9, 15) if kind == "phone" else F.when(size.between(12, 19), luhn(_digits(value))).otherwise(False)


def _votes(kind: Column, value: Column) -> list[Column]:
    """What each labeler says of a span: 1 personal, -1 not, 0 no opinion. In the order of ``VOTES``."""
    def says(yes: Column, no: Column | bool) -> Column:
        return F.when(yes, 1).when(F.lit(no) if isinstance(no, bool) else no, -1).otherwise(0)

    def by_kind(test: Callable[[str], Column]) -> Column:
        return F.coalesce(*[F.when(kind == n, test(name)) for n, name in enumerate(KINDS)])

    number = _digits(value)
    known = {"email": value.rlike(HOST_ENDINGS), "ip": ~value.rlike(NO_ONES), "card": number.rlike(ISSUERS), "phone": value.rlike(r"^[+(0]")}
    joined = F.col("before").rlike(r"[A-Za-z0-9_]$") | F.col("after").rlike("^[A-Za-z0-9_]")
    return [says(F.col("strict"), False), says(by_kind(lambda k: well_formed(k, value)), True), says(by_kind(known.get), True),
            says(F.col("before").rlike(PERSONAL_CUES), F.col("before").rlike(OTHER_CUES)), says(~joined, True)]


def trusted(counted: Column) -> Column:
    """Expectation maximisation over the combinations of votes on one kind of span.

    ``counted`` holds structs of ``votes`` and their number ``n``. Labelers are taken to
    err independently. Returns the structs with ``p``, the probability that such a span is personal.
    """
    def sums(p: Column, of: Callable[[Column], Column]) -> Column:
        """Smoothed number of personal and of other spans among those that ``of`` accepts."""
        both = F.zip_with(counted, p, lambda c, q: F.when(of(c), F.struct((c["n"] * q).alias("a"), (c["n"] * (1 - q)).alias("b"))))
        return F.aggregate(both, F.struct(F.lit(1.0).alias("a"), F.lit(1.0).alias("b")), lambda s, x: F.struct(
            (s["a"] + F.coalesce(x["a"], F.lit(0.0))).alias("a"), (s["b"] + F.coalesce(x["b"], F.lit(0.0))).alias("b")))

    def again(p: Column, _: Column) -> Column:
        every = sums(p, lambda c: F.lit(True))
        trust = F.array(*[F.array(*[sums(p, lambda c, k=k, v=v: c["votes"][k] == v) for v in (-1, 0, 1)]) for k in range(len(VOTES))])
        return given(F.struct(every.alias("every"), trust.alias("trust")), lambda m: F.transform(counted, lambda c: 1 / (1 + F.exp(
            -F.log(m["every"]["a"] / m["every"]["b"]) - F.aggregate(F.sequence(F.lit(0), F.lit(len(VOTES) - 1)), F.lit(0.0), lambda s, k: given(
                m["trust"][k][c["votes"][k] + 1], lambda t: s + F.log(t["a"] / (m["every"]["a"] + 2)) - F.log(t["b"] / (m["every"]["b"] + 2))))))))

    start = F.transform(counted, lambda c: 1 / (1 + F.exp(-_total(c["votes"]).cast("double"))))
    last = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, again)
    return F.arrays_zip(counted.alias("c"), last.alias("p"))


def _looks() -> Column:
    """What the classifier sees of a span: its checks, the word before it, its shape, and how it was found."""
    word = F.regexp_extract(F.lower("before"), r"([^\s]+)\s*$", 1)
    shape = F.regexp_replace(F.regexp_replace("value", "[0-9]", "9"), "[A-Za-z]+", "a")
    seen = [F.concat_ws(",", F.slice("votes", 2, 2), F.get("votes", F.lit(4))), F.pmod(F.xxhash64(word), F.lit(BUCKETS)),
            F.pmod(F.xxhash64(shape), F.lit(BUCKETS)), F.get("votes", F.lit(3))]
    return F.array(*[F.concat(F.lit(f"{n}:"), look.cast("string")) for n, look in enumerate(seen)])


def classified(spans: DataFrame) -> DataFrame:
    """Adds ``p``, the classifier's probability that a span is personal.

    The classifier is naive Bayes over ``_looks``. Each span counts for both
    classes, by the probability that the labelers' votes give it.
    """
    counts = spans.groupBy("kind", "votes").agg(F.count("*").alias("n"))
    believed = (counts.groupBy("kind").agg(F.sort_array(F.collect_list(F.struct("votes", "n"))).alias("counted"))
                .select("kind", F.explode(trusted(F.col("counted"))).alias("x")).select("kind", "x.c.votes", "x.p"))
    # At most one row for every kind and combination of votes, and one for every kind and look.
    soft = spans.join(F.broadcast(believed), ["kind", "votes"]).select("*", F.explode(_looks()).alias("look"))
    weights = soft.groupBy("kind", "look").agg(F.sum("p").alias("a"), F.sum(1 - F.col("p")).alias("b"))
    whole = Window.partitionBy("kind", F.substring("look", 1, 2))
    share = (F.sum("a").over(whole) + 1) / (F.sum(F.col("a") + F.col("b")).over(whole) + 2)
    # Smoothing adds one span of the usual mix, so a look that is hardly known says hardly anything.
    weights = weights.withColumn("share", share).withColumn("odds", F.log(F.col("share") / (1 - F.col("share")))).select(
        "kind", "look", (F.log((F.col("a") + F.col("share")) / (F.col("b") + 1 - F.col("share"))) - F.col("odds")).alias("weight"), "odds")
    return (spans.select("*", F.explode(_looks()).alias("look")).join(F.broadcast(weights), ["kind", "look"])
            .groupBy("row", "start", "end", "kind", "strict", "votes").agg((F.sum("weight") + F.avg("odds")).alias("score"))
            .withColumn("p", 1 / (1 + F.exp(-F.col("score")))))


def personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every span of personal data in each text.

    Returns the other columns of ``docs`` with ``base`` (well-formed spans) and ``spans``
    (those and what the classifier adds). Both list ``start``, ``kind`` (its place in
    ``KINDS``) and ``end`` in that order; positions count code points, and the end is exclusive.
    Added spans pass the checks of their kind and never overlap well-formed ones. Well-formed means: a mail
    address; four numbers of at most 255; 12 to 19 digits with a right check
    digit; a plus sign and 9 to 15 digits. A null or empty text has none.
    Repeated rows and rows without an id each keep their own spans. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    text = F.when(F.contains(text, F.lit(_MARK)), F.translate(text, _MARK, _OTHER)).otherwise(text)
    kept = without(docs, text_col, "base", "spans").columns

    def strict(kind: str) -> Column:
        return F.filter(matches(F.col("__text"), STRICT[kind]), lambda m: well_formed(kind, m["value"])).alias(f"__{kind}")

    found = (docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("__doc"), text.alias("__text"))
             .select("__doc", *map(strict, KINDS), F.concat(*[matches(F.col("__text"), p) for p in LOOSE]).alias("loose")))
    kind = F.when(F.col("m.value").rlike("[A-Za-z]"), 0).when(F.col("m.value").rlike(r"\.[)\]}]"), 1).when(
        F.length(_digits(F.col("m.value"))) == 16, 2).otherwise(3)

    def named(n: int) -> Column:
        return F.transform(f"__{KINDS[n]}", lambda m: F.struct(m["start"].alias("start"), F.lit(n).alias("kind"), m["end"].alias("end")))

    def tagged(column: str, n: int) -> Column:
        return F.transform(column, lambda m: F.struct(F.lit(n).alias("kind"), m.alias("m")))

    seen = F.concat(*[tagged(f"__{k}", n) for n, k in enumerate(KINDS)], tagged("loose", -1))
    rows = stored(found.select(F.monotonically_increasing_id().alias("row"), "__doc", F.array_sort(F.concat(*map(named, range(len(KINDS))))).alias("base"),
                               seen.alias("seen")), "personal-data")

    spans = (rows.select("row", F.inline("seen")).withColumn("strict", F.col("kind") >= 0)
             .withColumn("kind", F.when(F.col("strict"), F.col("kind")).otherwise(kind)).select("row", "kind", "strict", "m.*"))
    spans = spans.withColumn("votes", F.array(*_votes(F.col("kind"), F.col("value"))))
    behind = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    firm = [F.when(F.col("strict"), F.col(c)) for c in ("end", "start")]
    clear = (F.coalesce(F.max(firm[0]).over(behind), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(firm[1]).over(ahead) >= F.col("end"), F.lit(True)))
    spans = stored(spans.withColumn("clear", clear).where("strict OR clear").drop("clear"), "personal-spans")
    added = (classified(spans).where("NOT strict AND votes[1] = 1 AND p >= 0.5").groupBy("row")
             .agg(F.collect_list(F.struct("start", "kind", "end")).alias("more")))
    every = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    return rows.join(added, "row", "left").select("__doc.*", "base", every.alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: well-formed spans counted by kind, their digest, and all spans."""
    found = personal_data(table(spark, folder, "documents").select("doc_id", "text"))

    def count(n: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == n)).cast("long").alias(f"n_{KINDS[n]}")

    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
