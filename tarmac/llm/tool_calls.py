"""Link tool calls in chats with their results and write them as canonical JSON.

A message may hold several calls as JSON; a later message holds the result of one call and
names it. A chat may use an id again in a later turn, so a result belongs to the latest message
before it that holds a call with its id. Calls and results meet in a hash join on conversation,
call and turn, so a conversation of any length is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CALLS = "array<struct<id:string,name:string,arguments:variant,after:array<string>>>"

# Indexes of a message's calls such that each stands after those of the message that it names in
# ``after``; of several candidates the first is taken. A circle is entered at its first call.
_IN_ORDER = """
aggregate(calls, struct(cast(array() as array<string>) as done, cast(array() as array<int>) as picked),
  (s, c) -> transform(array(coalesce(
      array_min(filter(sequence(0, size(calls) - 1), i -> not array_contains(s.picked, i) and
        size(array_except(array_intersect(coalesce(calls[i].after, array()), array_remove(transform(calls, x -> coalesce(x.id, '')), coalesce(calls[i].id, ''))), s.done)) = 0)),
      array_min(filter(sequence(0, size(calls) - 1), i -> not array_contains(s.picked, i))))),
    i -> struct(array_append(s.done, coalesce(calls[i].id, '')) as done, array_append(s.picked, i) as picked))[0],
  s -> s.picked)
"""


def canonical_json(value: Column) -> Column:
    """JSON without spaces and with sorted keys, from a variant."""
    return F.to_json(value)


def _faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments: an array of texts, empty if nothing is."""
    given = F.from_json(F.to_json(arguments), "map<string,variant>")
    entries = F.map_entries(F.coalesce(given, F.from_json(F.lit("{}"), "map<string,variant>")))
    kind = lambda v: F.schema_of_variant(v)
    names = F.transform(entries, lambda e: e["key"])
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.array_contains(names, p["name"])), lambda p: F.concat(F.lit("missing "), p["name"]))
    unknown = F.transform(F.filter(entries, lambda e: ~F.exists(parameters, lambda p: p["name"] == e["key"])), lambda e: F.concat(F.lit("unknown "), e["key"]))
    wrong = F.transform(
        F.filter(entries, lambda e: F.exists(parameters, lambda p: (p["name"] == e["key"]) & (p["type"] != kind(e["value"])))),
        lambda e: F.concat(F.lit("wrong type "), e["key"]))
    return F.array_sort(F.concat(missing, unknown, wrong))


def _answers(messages: DataFrame, asked: DataFrame) -> DataFrame:
    """Every result with the turn that ``asked`` for it, null if none did, and its number among that turn's results."""
    ids = asked.where("conv_id is not null").select("conv_id", F.explode("calls.id").alias("call_id"), "turn", F.lit(None).cast("string").alias("text"), F.lit(True).alias("asks"))
    results = messages.where("result_of is not null").select("conv_id", F.col("result_of").alias("call_id"), "turn", "text", F.lit(False).alias("asks"))
    # Results stand before the calls of their own turn, which they can't answer.
    so_far = Window.partitionBy("conv_id", "call_id").orderBy("turn", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = ids.where("call_id is not null").unionByName(results).withColumn("asked", F.max(F.when(F.col("asks"), F.col("turn"))).over(so_far))
    nth = F.row_number().over(Window.partitionBy("conv_id", "call_id", "asked").orderBy("turn", "text"))
    return met.where(~F.col("asks")).withColumn("nth", nth).drop("asks")


def linked_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Every tool call of ``messages`` with its result, and every other result as a row of its own.

    ``messages`` has conv_id, turn, text, ``calls`` (a JSON array of objects with id, name, arguments and,
    if a call needs others of the message first, their ids as ``after``) and ``result_of`` (the id of the call
    that the message answers). ``tools`` lists each tool's ``name`` and ``parameters``, an array of name, type
    (STRING, BIGINT, BOOLEAN and so on) and required.

    Ordered by conv_id, turn and place, calls stand after those that they need. ``status`` is ok, no result,
    unknown tool, bad arguments (see ``faults``), bad json (calls that can't be read), no call (a result alone) or
    further result. ``json`` is the call and its result as canonical JSON. A result answers the latest earlier turn that
    calls its id. If it has several results, the call holds the earliest, ties by text, and the others are further
    results. Ids repeated within a turn each get the result. A null conversation, turn or call id meets no result.
    """
    # null and '' hold no calls
    asked = messages.where(F.length("calls") > 0).select("conv_id", "turn", F.from_json("calls", CALLS).alias("calls"))
    unread = asked.where("calls is null").select("conv_id", "turn", F.lit("bad json").alias("status"))
    placed = asked.where("size(calls) > 0").select("conv_id", "turn", "calls", F.posexplode(F.expr(_IN_ORDER)).alias("place", "i"))
    calls = placed.select("conv_id", "turn", "place", F.expr("calls[i].id").alias("call_id"), F.expr("calls[i].name").alias("name"),
                          F.expr("calls[i].arguments").alias("arguments"))
    answers = _answers(messages, asked)
    first = answers.where("asked is not null and nth = 1").select("conv_id", "call_id", F.col("asked").alias("turn"), F.struct("text").alias("answer"))
    known = tools.select("name", "parameters")
    linked = calls.join(first, ["conv_id", "call_id", "turn"], "left").join(known, "name", "left")
    faults = F.when(F.col("parameters").isNotNull(), _faults(F.col("arguments"), F.col("parameters")))
    linked = linked.withColumn("faults", faults).withColumn("status", F.when(F.col("parameters").isNull(), "unknown tool").when(F.size("faults") > 0, "bad arguments")
                                                            .when(F.col("answer").isNull(), "no result").otherwise("ok"))
    arguments = canonical_json(F.col("arguments"))
    whole = F.to_json(F.struct(F.struct(F.col("arguments"), F.col("call_id").alias("id"), "name").alias("call"), F.col("answer.text").alias("result")))
    linked = linked.select("conv_id", "turn", "place", "call_id", "name", arguments.alias("arguments"), F.col("answer.text").alias("result"), "status", "faults", whole.alias("json"))
    alone = answers.where("asked is null or nth > 1").select(
        "conv_id", "turn", "call_id", F.col("text").alias("result"), F.when(F.col("asked").isNull(), "no call").otherwise("further result").alias("status"))
    return linked.unionByName(alone, allowMissingColumns=True).unionByName(unread, allowMissingColumns=True)
