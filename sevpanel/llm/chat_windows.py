"""Chat conversations as training windows of bounded length.

Prefix sums of turn lengths cut a conversation into spans of whole turns. Every
window starts with the conversation's system turn, repeats the last turns of
the span before as context, and continues with new turns. Only new assistant
turns count for the loss, so each is learned once.

Texts cannot fake the template: a backslash goes into every control string
inside them and is taken out again on reading. All steps are built-in Spark
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|turn|>", "<|end|>\n"
#: Strings that chat templates use as marks; none may appear in a formatted text.
CONTROLS = ["<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"]
#: Turns after which a new window starts in any case.
STRETCH = 256


def escape(text: Column) -> Column:
    """Double every backslash, then put one after the first character of each control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in CONTROLS:
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return text


def unescape(text: Column) -> Column:
    for mark in reversed(CONTROLS):
        text = F.replace(text, F.lit(f"{mark[0]}\\{mark[1:]}"), F.lit(mark))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def text_tokens(text: Column) -> Column:
    """An estimate of a text's tokens: runs of up to three letters or digits, and other visible characters."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,3}|[^\s\p{L}\p{N}]"))


def _role_line(role: Column) -> Column:
    """A role on one line: line breaks are written as ``<``, a backslash and ``n``, which no escaped text has."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n"))


def _first_turn(sizes: Column, place: Column, room: Column) -> Column:
    """The place of the first turn in the window of the last one of ``sizes``, filling windows one after the other."""
    start = F.struct(F.lit(0).alias("first"), F.lit(0).cast("long").alias("filled"), F.lit(0).alias("at"))

    def add(window: Column, size: Column) -> Column:
        fits = (window["filled"] == 0) | (window["filled"] + size <= room)
        return F.struct(
            F.when(fits, window["first"]).otherwise(window["at"]).alias("first"),
            (F.when(fits, window["filled"]).otherwise(0) + size).cast("long").alias("filled"), (window["at"] + 1).alias("at"))

    return place - F.size(sizes) + 1 + F.aggregate(sizes, start, add)["first"]


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 128, tokens: str | None = None) -> DataFrame:
    """Windows of conversations: ``conv_id``, ``window``, ``formatted``, ``n_repeated``, ``loss``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored, but for one named by ``tokens`` that holds each text's exact number
    of tokens; null or without it, the number is estimated. ``window`` is the place of the window's first new turn in its
    conversation. ``loss`` holds the ``start`` and ``length`` (code points) of
    the texts to learn; the first ``n_repeated`` turns stand in an earlier
    window too. Each window takes new turns until the next one would pass
    ``budget`` less ``history`` and the system turn. Only a single turn longer
    than that makes a window longer; no turn is ever cut or dropped. A new
    window also starts after every ``STRETCH`` turns, so that what a turn needs
    to know of those before it stays small in endless conversations.

    Turns go by ``turn``, nulls first, ties by role and text. Null roles and
    texts count as empty, null ``conv_id`` is a conversation like any other,
    and an empty table has no windows.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                        F.col(tokens).alias("tokens") if tokens else F.lit(None).cast("long").alias("tokens"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"place": F.row_number().over(order), "size": (F.coalesce("tokens", text_tokens(F.col("text"))) + F.lit(4)).cast("long")})
    system = (F.col("place") == 1) & (F.col("role") == "system")
    rows = rows.withColumns({"system": system, "new": F.when(system, 0).otherwise(F.col("size")).cast("long")})
    rows = rows.withColumns({
        "sizes": F.collect_list("new").over(order.rowsBetween(1 - STRETCH, Window.currentRow)), "sum": F.sum("new").over(so_far),
        "system_size": F.first(F.col("size") - F.col("new")).over(so_far)})
    own = (F.col("place") - 1) % STRETCH + 1
    room = F.lit(budget - history) - F.col("system_size")
    rows = rows.withColumn("window", _first_turn(F.slice("sizes", -own, own), F.col("place"), room)).drop("sizes")
    rows = rows.withColumn("before", F.col("sum") - F.col("new"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    starts = F.when(F.col("place") == F.col("window"), F.struct("window", "before"))
    rows = rows.withColumn("next", F.last(starts, ignorenulls=True).over(later))
    # The system turn goes to the first turn of each later window, not to all turns.
    first = F.first(F.when(F.col("system"), F.struct("role", "text"))).over(so_far)
    rows = rows.withColumn("head", F.when((F.col("place") == F.col("window")) & (F.col("place") > 1), first))

    def entry(window: Column, place: Column, repeated: bool, role: Column, text: Column) -> Column:
        return F.struct(window.alias("in"), F.struct(place.alias("place"), F.lit(repeated).alias("repeated"), role.alias("role"), text.alias("text")).alias("turn"))

    near = ~F.col("system") & (F.col("next.before") - F.col("before") <= history)
    entries = F.array(
        entry(F.col("window"), F.col("place"), False, F.col("role"), F.col("text")),
        F.when(near, entry(F.col("next.window"), F.col("place"), True, F.col("role"), F.col("text"))),
        F.when(F.col("head").isNotNull(), entry(F.col("window"), F.lit(1), True, F.col("head.role"), F.col("head.text"))))
    rows = rows.select("conv_id", F.inline(F.array_compact(entries)))
    windows = rows.groupBy("conv_id", F.col("in").alias("window")).agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit(START), _role_line(t["role"]), F.lit("\n")))
    windows = windows.withColumns({"heads": heads, "texts": F.transform("turns", lambda t: escape(t["text"]))})
    windows = windows.withColumn("pieces", F.zip_with("heads", "texts", lambda h, t: F.concat(h, t, F.lit(END))))

    def span(turn: Column, i: Column) -> Column:
        before = F.aggregate(F.slice("pieces", F.lit(1), i), F.lit(0), lambda n, piece: n + F.length(piece))
        learned = (turn["role"] == "assistant") & ~turn["repeated"]
        return F.when(learned, F.struct((before + F.length(F.get("heads", i))).alias("start"), F.length(F.get("texts", i)).alias("length")))

    return windows.select(
        "conv_id", "window", F.array_join("pieces", "").alias("formatted"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"), F.array_compact(F.transform("turns", span)).alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Conversations from formatted windows: ``conv_id``, ``turns`` (``role``, ``text``), ``learned`` texts, ``formatted_chars``."""
    pieces = F.filter(F.split("formatted", r"<\|turn\|>"), lambda p: p != "")
    fresh = F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces))

    def parsed(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        return F.struct(unescape(F.replace(role, F.lit("<\\n"), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    read = windows.select("conv_id", "window", F.length("formatted").alias("chars"), F.transform(fresh, parsed).alias("turns"), learned.alias("learned"))
    whole = F.array_sort(F.collect_list(F.struct("window", "turns", "learned")))
    read = read.groupBy("conv_id").agg(whole.alias("windows"), F.sum("chars").alias("formatted_chars"))
    return read.select("conv_id", F.flatten("windows.turns").alias("turns"), F.flatten("windows.learned").alias("learned"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and reduce each to counts and digests."""
    read = read_windows(format_windows(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
