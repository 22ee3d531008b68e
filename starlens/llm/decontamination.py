"""Finds documents that hold questions of a benchmark, also with other numbers and names in them.

A text has two forms, word by word: its plain lower-case words, and a template
in which names, numbers, numbers with a unit, and units each became a
placeholder of their kind.  Windows of ``WINDOW`` words are joined by hash, and a
document has an item's window if it has either form of it.  A document holds an
item if it has ``SHARE`` of the item's windows and its values take the places of
the item's values consistently: where the item repeats a value, the document
repeats one too.  An item with few windows is looked for as a whole instead.

Everything here is column expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.common import stored, table

WINDOW, SHARE = 5, 0.8
#: With fewer windows than this, a single one that is missing would take an item below ``SHARE``.
FEW = 5
#: A template says something only with so many words that are no names or numbers.
LITERAL = 3
#: A single word is no question: any text may hold it.
LEAST_WORDS = 2
#: What names a candidate: a document, by its id and text, and an item.
CANDIDATE = ("doc_id", "text_key", "item_id")
#: Rows of a join's smaller side that are still sent to every executor, at most some tens of MB.
SENT_ROWS = 1_000_000
UNITS = (
    "mm cm dm m km in inch inches ft feet yd yards mi mile miles mg g kg t lb lbs oz ml cl l hl gal s sec seconds min minutes h hr hrs "
    "hours days weeks months years hz khz mhz ghz w kw mw v kv a ma j kj cal kcal n pa kpa bar k c f usd eur gbp dollars euros cents "
    "percent degrees kmh mph mps"
).split()
SYMBOLS = "%€$£°"
#: Each stands before its value. A first word can be a name or just begin a sentence.
NAME_MARK, NUMBER_MARK, QUANTITY_MARK, UNIT_MARK, FIRST_MARK = MARKS = "\ue000\ue001\ue002\ue003\ue004"
#: Stands for the points and commas inside a number.
POINT = "\ue005"
#: A capitalised word inside a sentence begins like this, and any other one like that.
NAME = r"\p{Lu}(?<=[\p{Ll},;:] \p{Lu})\p{Ll}"
FIRST = rf"(?<![\p{{L}}{NAME_MARK}])\p{{Lu}}\p{{Ll}}"
IN_WORDS = rf"\p{{L}}\p{{N}}{POINT}{SYMBOLS}"
#: After a marked number. In "m2", the letter is no unit.
UNIT = rf"(?i:{'|'.join(sorted(UNITS, key=len, reverse=True))})(?![\p{{L}}\p{{N}}]| {NUMBER_MARK})|[{SYMBOLS}]"


def marked(text: Column, firsts: bool = False) -> Column:
    """The text in lower case with a mark before each value; also before capitalised first words if ``firsts``."""
    # A symbol counts only as the unit of a number before it.
    text = F.regexp_replace(text, rf"[{MARKS}{POINT}{SYMBOLS}](?<!\p{{Nd}} ?[{SYMBOLS}])", " ")
    text = F.regexp_replace(text, NAME, f"{NAME_MARK}$0")
    if firsts:
        text = F.regexp_replace(text, FIRST, f"{FIRST_MARK}$0")
    text = F.regexp_replace(text, r"[.,](?<=\p{Nd}[.,])(?=\p{Nd})", POINT)
    text = F.regexp_replace(text, rf"\p{{Nd}}[\p{{Nd}}{POINT}]*", f" {NUMBER_MARK}$0 ")
    return F.lower(F.regexp_replace(text, rf"{NUMBER_MARK}([^ ]+)  ?({UNIT})", f"{QUANTITY_MARK}$1 {UNIT_MARK}$2 "))


def _words(text: Column) -> Column:
    return F.split(text, f"[^{IN_WORDS}{MARKS}]+")


def plain(text: Column) -> Column:
    """Words of a marked text without the marks; the first and last can be empty."""
    return _words(F.regexp_replace(text, f"[{MARKS}]", ""))


def template(text: Column) -> Column:
    """Words of a marked text with a mark in place of each value, as many as ``plain`` has."""
    return _words(F.regexp_replace(text, f"([{MARKS}])[{IN_WORDS}]+", "$1"))


def values(words: Column, forms: Column) -> Column:
    """For each word the value that its placeholder stands for, a quantity with its unit; null for other words."""
    return F.transform(
        forms,
        lambda form, k: F.when(form.isin(NAME_MARK, NUMBER_MARK), F.get(words, k)).when(form == QUANTITY_MARK, F.concat_ws(" ", F.get(words, k), F.get(words, k + 1))),
    )


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, even where ``use`` refers to it inside another function's loop."""
    return F.element_at(F.transform(F.array(value), use), 1)


def windows(words: Column, length: Column) -> Column:
    """Hash of every window of ``length`` words; none for a text with fewer words."""

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - length + 1, F.lit(1)))
        return F.when(F.size(w) >= length, F.transform(starts, lambda k: F.xxhash64(F.slice(w, k, length))))

    return F.coalesce(once(words, hashed), F.array().cast("array<bigint>"))


def _sent_if_small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast only if it is known to be small; larger ones are shuffled."""
    return F.broadcast(df) if df.count() <= SENT_ROWS else df


def _enough(parts: str) -> Column:
    """A document that has ``SHARE`` of the parts must have one of any so many."""
    return F.floor(F.size(parts) * F.lit(1 - SHARE) + 1e-9).cast("int") + 1


def item_windows(items: DataFrame) -> DataFrame:
    """Per item: its words' values, the length of its windows, the windows in order (``placed``), and ``keys``.

    A window has the hash of its plain words and, if enough of them are literal,
    those of its template with first words as words and as names.  ``parts`` are
    the distinct windows and ``spoken`` those with a template.  The keys alone
    find all documents that can have ``SHARE`` of either.
    """
    text = marked(F.col("text"), firsts=True)
    forms = {"item_plain": plain(text), "item_template": template(F.translate(text, FIRST_MARK, "")), "item_named": template(F.translate(text, FIRST_MARK, NAME_MARK))}
    words = items.select("item_id", *(F.filter(form, lambda w: w != "").alias(name) for name, form in forms.items()))
    words = stored(words.filter(F.size("item_plain") >= LEAST_WORDS), "benchmark-words")
    n = F.size("item_plain")
    words = words.withColumn("length", F.when(n >= WINDOW + FEW - 1, WINDOW).otherwise(n))

    def spoken(form: str, k: Column) -> Column:
        part = F.slice(form, k, F.col("length"))
        return F.when(F.size(F.filter(part, lambda w: ~w.isin(NAME_MARK, NUMBER_MARK, QUANTITY_MARK))) >= LITERAL, F.xxhash64(part))

    placed = F.transform(
        F.sequence(F.lit(1), n - F.col("length") + 1),
        lambda k: F.struct(F.xxhash64(F.slice("item_plain", k, F.col("length"))).alias("plain"), spoken("item_template", k).alias("template"), spoken("item_named", k).alias("named")),
    )
    found = stored(words.withColumn("placed", placed).withColumn("item_values", values(F.col("item_plain"), F.col("item_named"))), "benchmark-windows")
    found = found.withColumn("parts", F.array_sort(F.array_distinct("placed"))).withColumn("spoken", F.filter("parts", lambda p: p["template"].isNotNull()))
    some = F.slice("spoken", F.lit(1), _enough("spoken"))
    keys = F.concat(F.slice("parts", F.lit(1), _enough("parts"))["plain"], some["plain"], some["template"], some["named"])
    return found.withColumn("keys", F.array_distinct(F.array_compact(keys))).drop("item_plain", "item_template", "item_named")


def _part_found(parts: str, has: Callable[[Column], Column]) -> Column:
    return F.try_divide(F.size(F.filter(parts, has)), F.size(parts))


def _held(both: DataFrame) -> DataFrame:
    """Which candidates have ``SHARE`` of their item's windows, whether its values are replaced consistently (``steady``), and whether any is."""
    # How far each of the item's windows is moved in the document.
    place = lambda where, key: F.nullif(F.array_position(where, key), F.lit(0))
    moved = F.transform("placed", lambda p, k: (F.coalesce(place("plain", p["plain"]), place("template", p["template"]), place("template", p["named"])) - k - 1).cast("int"))
    asked_for = lambda *names: F.array_compact(F.concat(*(F.col("parts")[name] for name in names)))
    has = {"has_plain": F.array_intersect(asked_for("plain"), "plain"), "has_template": F.array_intersect(asked_for("template", "named"), "template")}
    # Each step is stored: Spark would otherwise compute a list again for each element of a loop that uses it.
    both = stored(both.withColumns(has | {"moved": moved}).drop("plain", "template", "placed"), "candidate-places")

    is_plain = lambda p: F.array_contains("has_plain", p["plain"])
    is_there = lambda p: is_plain(p) | F.exists("has_template", lambda h: h.eqNullSafe(p["template"]) | h.eqNullSafe(p["named"]))
    both = both.withColumn("copied", _part_found("parts", is_plain)).withColumn("share", F.greatest("copied", _part_found("spoken", is_there)))
    # The item is where the middle one of its windows says.
    order = F.array_sort(F.array_compact("moved"))
    held = both.filter(F.col("share") >= SHARE - 1e-9).withColumn("start", F.get(order, (F.size(order) / 2).cast("int")))
    held = stored(held.drop("parts", "spoken", "has_plain", "has_template"), "contaminated")
    # Values are compared where a window and its counterpart both have a placeholder.
    swaps = F.transform(
        "moved",
        lambda m, k: F.when(
            F.abs(m - F.col("start")) <= WINDOW,
            F.arrays_zip(F.slice("item_values", k + 1, F.col("length")).alias("old"), F.slice("values", k + m + 1, F.col("length")).alias("new")),
        ),
    )
    swaps = F.array_distinct(F.filter(F.flatten(F.array_compact(swaps)), lambda s: s["old"].isNotNull() & s["new"].isNotNull()))
    held = stored(held.select(*CANDIDATE, "share", "copied", swaps.alias("swaps")), "swapped-values")
    # A repeated value that is replaced by two different ones speaks against the same question, unless all of it is there word for word.
    whole = F.col("copied") == 1
    steady = whole | (F.size("swaps") <= F.size(F.array_distinct(F.col("swaps")["old"])))
    return held.select(*CANDIDATE, "share", steady.alias("steady"), (~whole & F.exists("swaps", lambda s: s["old"] != s["new"])).alias("reworded"))


def _places(both: DataFrame) -> DataFrame:
    """Each candidate once for every place where many of the item's windows line up, with only that part of the document."""
    place = lambda name, key: F.nullif(F.array_position(F.col("placed")[name], key), F.lit(0))
    form = lambda j: F.get("template", j)
    lined = F.transform("plain", lambda p, j: (j + 1 - F.coalesce(place("plain", p), place("template", form(j)), place("named", form(j)))).cast("int"))
    n = F.size("placed")
    # Each change takes up to ``length`` windows and can move those after it, so a copy has this many in line somewhere.
    least = SHARE * n / ((1 - SHARE) * n / F.col("length") + 1)
    starts = both.select(*CANDIDATE, least.alias("least"), F.explode(F.array_compact(lined)).alias("start"))
    starts = starts.groupBy(*CANDIDATE, "least", "start").count().filter("count >= least - 1e-9").drop("least", "count")
    first = F.greatest(F.col("start") - WINDOW, F.lit(0))
    size = F.greatest(F.col("start") + n + WINDOW - first, F.lit(0))
    part = {"plain": F.slice("plain", first + 1, size), "template": F.slice("template", first + 1, size), "values": F.slice("values", first + 1, size + F.col("length") - 1)}
    return _of_candidates(both, starts).withColumns(part).drop("start")


def _of_candidates(both: DataFrame, some: DataFrame) -> DataFrame:
    """Rows of ``both`` for the candidates in ``some``, whose other columns are added; documents may lack an id."""
    same = F.expr("b.text_key = s.text_key AND b.item_id = s.item_id AND b.doc_id <=> s.doc_id")
    return both.alias("b").join(some.alias("s"), same).select("b.*", *[f"s.{c}" for c in some.columns if c not in CANDIDATE])


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, share, reworded) for each document of ``docs`` (doc_id, text) that holds an item of ``items`` (item_id, text).

    ``share`` is the part of the item's windows found, ``reworded`` whether
    values differ from the item's.  Of several copies in a document, one with
    consistent values is enough.  Null texts hold nothing, and items of a
    single word are too short to tell.  Repeated rows count once.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    items = stored(item_windows(items), "benchmark")
    keys = stored(items.select("item_id", F.explode("keys").alias("key")).distinct(), "benchmark-keys")
    # At most WINDOW + FEW - 2 different lengths.
    lengths = sorted(r.length for r in items.select("length").distinct().collect())

    def all_windows(text: Column) -> Column:
        of = lambda words: [windows(words, F.lit(n)) for n in lengths]
        both = lambda f: F.when(f["plain"] == f["template"], F.concat(*of(f["plain"]))).otherwise(F.concat(*of(f["plain"]), *of(f["template"])))
        return once(once(marked(text), lambda t: F.struct(plain(t).alias("plain"), template(t).alias("template"))), both)

    seen = docs.select("doc_id", "text_key", F.explode(all_windows(F.col("text")) if lengths else F.array().cast("array<bigint>")).alias("key"))
    pairs = stored(seen.join(_sent_if_small(keys), "key").select(*CANDIDATE).distinct(), "candidates")
    asked = _sent_if_small(pairs).alias("p")
    both = docs.alias("d").join(asked, F.expr("d.text_key = p.text_key and d.doc_id <=> p.doc_id")).select("d.doc_id", "d.text_key", "text", "item_id")
    # Each step is stored, as in ``_held``.
    both = both.withColumn("marked", marked(F.col("text")))
    both = stored(both.select(*CANDIDATE, plain(F.col("marked")).alias("words"), template(F.col("marked")).alias("forms")), "candidate-words")
    of_text = {"plain": windows(F.col("words"), F.col("length")), "template": windows(F.col("forms"), F.col("length")), "values": values(F.col("words"), F.col("forms"))}
    both = stored(both.join(_sent_if_small(items.drop("keys")), "item_id").withColumns(of_text).drop("words", "forms"), "candidate-windows")

    held = _held(both)
    # The first place of each window can belong to another variant of the question, so the others are tried one by one.
    unsteady = stored(held.filter("NOT steady").select(*CANDIDATE).distinct(), "unsteady")
    again = _held(_places(stored(_of_candidates(both, unsteady), "unsteady-windows")))
    held = held.union(again).filter("steady").groupBy("doc_id", "item_id").agg(F.max_by(F.struct("share", "reworded"), F.struct("share", ~F.col("reworded"))).alias("best"))
    return held.select("doc_id", "item_id", "best.share", "best.reworded")


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
