"""Find benchmark questions in documents, also with their numbers, names or units exchanged.

Everything here is a Spark expression or join, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercast.llm.tables import broadcast_if_small
from ordercast.session import materialize

WINDOW = 6
MIN_SHARE = 0.5
#: So many words of an item in a row, all unchanged, count whatever their share.
LONG_RUN = 30
#: Parts of a copy are also looked for so many words beside the places that windows give.
REACH = 3
#: Units that count as exchangeable after a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml l s min h hours minutes seconds days weeks years meters metres "
         "kilometers miles feet inches pounds grams kilograms liters litres gallons dollars euros cents percent").split()
NAME = r"(?<=[\p{Ll},;] )\p{Lu}\p{Ll}+"
UNIT = rf"(?i)(?<=\d )(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])"
SLOTS = ("0number", "0unit", "0name")


def word_list(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def template_list(text: Column, name_at: str = NAME) -> Column:
    """The same words with a typed placeholder for each number, unit after a number, and name.

    A name is a capitalised word within a sentence.  Each placeholder stands for one word, so both
    lists have equal positions.
    """
    number, unit, name = SLOTS
    text = F.regexp_replace(F.regexp_replace(text, UNIT, unit), name_at, name)
    return word_list(F.regexp_replace(text, r"(?<![\p{L}\p{N}])\d+(?![\p{L}\p{N}])", number))


def template_windows(texts: DataFrame, key: str, lengths: Column) -> DataFrame:
    """``key``, position from 0 and hash of every run of ``template`` words that has one of the ``lengths``."""
    words = F.col("template")
    hashed = F.flatten(F.transform(lengths, lambda n: F.when(F.size(words) >= n, F.transform(
        F.sequence(F.lit(0), F.size(words) - n),
        lambda k: F.struct(k.alias("at"), F.xxhash64(F.slice(words, k + 1, n)).alias("window")))).otherwise(F.array())))
    return texts.select(key, F.explode(hashed).alias("w")).select(key, "w.at", "w.window")


def nearby_places(hits: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and the ``shifts`` of hits that can belong to one copy.

    Ranges of twice the item's length overlap by half, so that any two shifts within its length share one.
    """
    size = F.size("item_words")
    ranges = F.array(*(F.floor((F.col("shift") + x) / (2 * size)) * 2 + k for k, x in enumerate((F.lit(0), size))))
    return (hits.join(items.select("item_id", "item_words"), "item_id")
            .select("doc_id", "item_id", "shift", F.explode(ranges).alias("range"))
            .groupBy("doc_id", "item_id", "range").agg(F.sort_array(F.collect_set("shift")).alias("shifts"))
            .select("doc_id", "item_id", "shifts").distinct())


def fits(k: Column, shift: Column) -> Column:
    """Whether the item's word ``k`` has the document's word or template there; null beyond either end."""
    return (F.get("template", k + shift) == F.get("item_template", k)) | (F.get("words", k + shift) == F.get("item_words", k))


def in_a_run(k: Column, shift: Column) -> Column:
    """Whether word ``k`` is one of three in a row that fit."""
    before, after = fits(k - 1, shift), fits(k + 1, shift)
    return fits(k, shift) & ((before & after) | (before & fits(k - 2, shift)) | (after & fits(k + 2, shift)))


def is_consistent(fitting: Column, slots: Column, changed: Column) -> Column:
    """Whether the exchanged values can come from asking the same question with other values.

    That holds if equal values were replaced by equal ones and different ones by different ones, or
    if most were not replaced.  Where at least half of the fitting words are unchanged, single
    exceptions are allowed, as numbers drawn anew often coincide: half of the numbers may break the
    mapping from old to new values, and half of the repetitions of names and units.  A slot beside a
    word that does not fit is not judged then, as its value may have got another number of words.
    """
    def kinds(some: Column, *fields: str) -> Column:
        return F.size(F.array_distinct(F.transform(some, lambda x: F.struct(*(x[field] for field in fields)))))

    pairs = kinds(slots, "old", "new")
    strict = (kinds(slots, "old") == pairs) & (kinds(slots, "new") == pairs)
    numbers = F.filter(slots, lambda x: x["framed"] & (x["kind"] == SLOTS[0]))
    labels = F.filter(slots, lambda x: x["framed"] & (x["kind"] != SLOTS[0]))
    broken = [kinds(some, "old", "new") - kinds(some, "old") for some in (numbers, labels)]
    mostly = (2 * broken[0] <= F.size(numbers)) & (2 * broken[1] <= F.size(labels) - kinds(labels, "old"))
    return strict | (2 * changed <= F.size(slots)) | ((2 * changed <= F.size(fitting)) & mostly)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id``, ``item_id``, ``share``, ``n_changed``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  Both are turned into
    templates and joined on the hashes of all 6-word windows, or of the whole template of a shorter
    item.  Each hit places the item over the document.  Inserted and dropped words move the rest of
    a copy, so the words that fit are added up over places close together: all at the best place,
    and runs of three or more at the others.

    An item counts if at least ``min_share`` of its words fit, or 30 in a row are unchanged, and
    the exchanged values are consistent (``is_consistent``).

    ``share`` is the fitting part and ``n_changed`` the number of exchanged values, 0 for a plain
    copy.  A document has one row per item, its best.  Null and empty texts and null ids match nothing.
    An item shorter than a window needs two unchanged words if values were exchanged, so that
    "in Paris" is not found wherever a place is named.
    """
    items = materialize(benchmark.where("item_id is not null").select(
        "item_id", word_list(F.col("text")).alias("item_words"), template_list(F.col("text")).alias("item_template"),
        template_list(F.col("text"), rf"{NAME}|^\p{{Lu}}\p{{Ll}}+").alias("inner_template"))
        .where(F.size("item_words") > 0).dropDuplicates(["item_id"]), "decontamination")
    # within a sentence, an item's capitalised first word looks like a name
    templates = items.select("item_id", F.explode(F.array_distinct(F.array("item_template", "inner_template"))).alias("template"))
    own_length = F.array(F.least(F.size("template"), F.lit(WINDOW)))
    wanted = materialize(template_windows(templates, "item_id", own_length).withColumnRenamed("at", "item_at").distinct(),
                         "decontamination")
    lengths = items.select(F.least(F.size("item_words"), F.lit(WINDOW)).alias("n")).distinct().collect()
    lengths = F.array(*(F.lit(row["n"]) for row in lengths))
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    # the words are a column of their own, so they are not split again for each window
    templates = docs.select("doc_id", template_list(F.col("text")).alias("template"))
    hits = (template_windows(templates, "doc_id", lengths).join(broadcast_if_small(wanted), "window")
            .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    places = materialize(nearby_places(hits, items), "decontamination")

    found = broadcast_if_small(materialize(places.select("doc_id").distinct(), "decontamination"))
    texts = docs.join(found, "doc_id", "left_semi").select(
        "doc_id", word_list(F.col("text")).alias("words"), template_list(F.col("text")).alias("template"))
    numbers = F.sequence(F.lit(0), F.size("item_template") - 1)
    best = F.array_max(F.transform("shifts", lambda shift: F.struct(
        F.size(F.filter(numbers, lambda k: fits(k, shift))).alias("n"),
        F.size(F.filter(numbers, lambda k: F.get("words", k + shift) == F.get("item_words", k))).alias("same"),
        shift.alias("shift"))))["shift"]
    around = F.array_distinct(F.flatten(F.transform("shifts", lambda x: F.sequence(x - REACH, x + REACH))))
    # the place that each word of the item is read at, null if it fits at none
    chosen = F.transform(numbers, lambda k: F.when(fits(k, F.col("best")), F.col("best")).otherwise(
        F.get(F.filter("around", lambda shift: in_a_run(k, shift)), F.lit(0))))
    pairs = F.transform("chosen", lambda shift, k: F.struct(
        shift.isNotNull().alias("fits"), F.get("item_template", k).alias("kind"),
        (F.coalesce(fits(k - 1, shift), F.lit(True)) & F.coalesce(fits(k + 1, shift), F.lit(True))).alias("framed"),
        F.get("item_words", k).alias("old"), F.get("words", k + shift).alias("new")))
    fitting = F.filter("pairs", lambda x: x["fits"])
    slots = F.filter("fitting", lambda x: x["kind"].isin(*SLOTS))
    unchanged = F.array_join(F.transform("pairs", lambda x: F.when(x["old"] == x["new"], "=").otherwise(".")), "")
    changed = F.size(F.filter("slots", lambda x: x["old"] != x["new"]))
    enough = (changed == 0) | (F.size("pairs") >= WINDOW) | (F.size("fitting") - changed >= 2)
    return (places.join(texts, "doc_id").join(items, "item_id")
            .withColumns({"best": best, "around": around}).withColumn("chosen", chosen)
            .select("doc_id", "item_id", pairs.alias("pairs")).withColumn("fitting", fitting).withColumn("slots", slots)
            .where((F.size("fitting") >= min_share * F.size("pairs")) | unchanged.contains("=" * LONG_RUN))
            .where(is_consistent(F.col("fitting"), F.col("slots"), changed) & enough)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct((F.size("fitting") / F.size("pairs")).alias("share"), (-changed).alias("kept"))).alias("best"))
            .select("doc_id", "item_id", "best.share", (-F.col("best.kept")).alias("n_changed")))
