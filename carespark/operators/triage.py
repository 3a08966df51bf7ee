"""Symptom triage: from free text to kept symptoms, remedies and doctors.

A request's text is split into tokens, tokens are matched against the
lower-cased catalog names, at most three matched symptoms are kept, and the
kept symptoms lead to remedies (through ``symptom_remedies``) and to
specialties and their doctors (through ``symptom_specialties``).

The catalog is fixed in size while requests grow without bound, so a request
stays one row throughout: its tokens are looked up in the catalog's names where
the row lives, and one shuffle on ``request_id``, which carries only the found
ids, collapses repeated deliveries.  What the catalog says about the few kept
symptoms, folded into one *profile* row per symptom, is looked up after that.
Nothing is fanned out per token and gathered again, which would sort many
times the requests' own size.  Counts
that would need a fan-out over doctors are sums of per-specialty counts
instead, since a doctor has exactly one specialty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.functions.text import strip, title_case, tokens
from carespark.plans.sizing import broadcast_catalog

# A request keeps at most this many matched symptoms.
KEEP = 3
REMEDY_CONTENT = ["rec_name", "rec_type", "instructions", "disclaimer"]
_LOWEST = -(1 << 62)
# Names are listed by a hash with this many values, so that a token is compared with few of them.
_SLOTS = 1024


@dataclass(frozen=True)
class Catalog:
    """The symptom catalog and the doctors it leads to."""

    symptoms: DataFrame
    symptom_remedies: DataFrame
    remedies: DataFrame
    symptom_specialties: DataFrame
    specialties: DataFrame
    doctors: DataFrame


def remedy_contents(remedies: DataFrame) -> DataFrame:
    """Remedies with ``content_id``: the smallest ``rec_id`` of equal content.

    Remedies repeat under new ids; two remedies with equal name, type,
    instructions and disclaimer (NULLs equal) count as one.
    """
    w = Window.partitionBy(*REMEDY_CONTENT)
    return remedies.withColumn("content_id", F.min("rec_id").over(w))


def linked_remedies(catalog: Catalog) -> DataFrame:
    """Distinct (symptom_id, remedy content) over links to existing remedies."""
    rem = remedy_contents(catalog.remedies)
    links = catalog.symptom_remedies.select("symptom_id", "rec_id").where(
        F.col("symptom_id").isNotNull())
    return (links.join(rem, "rec_id")
            .select("symptom_id", "content_id", *REMEDY_CONTENT)
            .dropDuplicates(["symptom_id", "content_id"]))


def doctors_per_specialty(doctors: DataFrame, specialties: DataFrame) -> DataFrame:
    """Existing specialties with their doctor count (0 when none)."""
    counts = doctors.groupBy("specialty_id").agg(F.count(F.lit(1)).alias("n_doctors"))
    return (specialties.select("specialty_id", "specialty_name")
            .join(counts, "specialty_id", "left")
            .withColumn("n_doctors", F.coalesce("n_doctors", F.lit(0)).cast("bigint")))


def linked_specialties(catalog: Catalog) -> DataFrame:
    """Distinct (symptom_id, specialty) over links to existing specialties."""
    spec = doctors_per_specialty(catalog.doctors, catalog.specialties)
    links = catalog.symptom_specialties.select("symptom_id", "specialty_id").where(
        F.col("symptom_id").isNotNull())
    return links.join(spec, "specialty_id").dropDuplicates(["symptom_id", "specialty_id"])


def symptom_profile(catalog: Catalog) -> DataFrame:
    """One row per catalog symptom with everything triage needs from it.

    ``lname`` is the lower-cased name that tokens are matched against (names
    are not stripped); ``title`` the title-cased name that summaries show,
    cased once per catalog symptom rather than once per request; ``remedy_ids`` are the content ids of its remedies;
    ``specialties`` pairs each linked specialty with its doctor count.  The
    size is bounded by the catalog, never by requests or doctors.
    """
    rem = (linked_remedies(catalog).groupBy("symptom_id")
           .agg(F.array_sort(F.collect_set("content_id")).alias("remedy_ids")))
    spec = (linked_specialties(catalog).groupBy("symptom_id")
            .agg(F.array_sort(F.collect_set(F.struct("specialty_id", "n_doctors")))
                 .alias("specialties")))
    base = catalog.symptoms.select(
        "symptom_id", F.lower("symptom_name").alias("lname"), "symptom_name",
        title_case("symptom_name").alias("title"), "doctor_advice", "priority")
    return (base.join(rem, "symptom_id", "left").join(spec, "symptom_id", "left")
            .withColumn("remedy_ids", F.coalesce("remedy_ids", F.array().cast("array<bigint>")))
            .withColumn("specialties", F.coalesce(
                "specialties", F.array().cast("array<struct<specialty_id:bigint,n_doctors:bigint>>"))))


def parse_symptoms(requests: DataFrame, text: str = "symptoms_input") -> DataFrame:
    """Adds ``blank`` (NULL or only whitespace) and ``tokens`` (distinct)."""
    return requests.withColumns({
        "blank": F.coalesce(strip(text) == "", F.lit(True)),
        "tokens": F.array_distinct(tokens(text)),
    })


def _by_priority(left: Column, right: Column) -> Column:
    # Higher priority first, NULL lowest, then the smaller symptom id.
    lp = F.coalesce(left["priority"], F.lit(_LOWEST))
    rp = F.coalesce(right["priority"], F.lit(_LOWEST))
    return (F.when(lp > rp, -1).when(lp < rp, 1)
            .when(left["symptom_id"] < right["symptom_id"], -1)
            .when(left["symptom_id"] > right["symptom_id"], 1).otherwise(0))


def top_symptoms(matched: Column, k: int = KEEP) -> Column:
    """Keep rule: with more than ``k`` matches the ``k`` most urgent, in
    priority order; otherwise all of them, in symptom_id order."""
    return F.when(F.size(matched) > k, F.slice(F.array_sort(matched, _by_priority), 1, k)
                  ).otherwise(matched)


def _slot(name: Column) -> Column:
    return F.pmod(F.hash(name), F.lit(_SLOTS))


def name_lists(symptoms: DataFrame) -> DataFrame:
    """The catalog's lower-cased names in one row: ``names``, an array with the names of each ``_slot``.

    Joined on ``no_text``, which is false, so that blank texts do without them.
    """
    lname = F.lower("symptom_name")
    names = F.collect_set(F.struct(_slot(lname).alias("slot"), lname.alias("lname"),
                                   F.struct("symptom_id", "priority").alias("symptom")))
    return (symptoms.where(F.col("symptom_id").isNotNull())
            .agg(names.alias("names"), (F.count(F.lit(1)) < 0).alias("no_text"))
            .select("no_text", F.transform(F.sequence(F.lit(0), F.lit(_SLOTS - 1)), lambda i: F.filter(
                "names", lambda n: n["slot"] == i)).alias("names")))


def match_symptoms(requests: DataFrame, symptoms: DataFrame, keep: int = KEEP,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct ``request_id`` with the catalog symptoms it names.

    Columns: request_id, user_id, ts, outcome, matched (every matched
    symptom, by id), kept (the kept ones, in keep order), plus ``carry``
    columns of the request.  A symptom is only its id and priority here, so
    that is all the one shuffle of requests carries.
    """
    own = ["request_id", "user_id", "ts", *carry]
    named = F.flatten(F.transform("tokens", lambda t: F.transform(
        F.filter(F.col("names")[_slot(t)], lambda n: n["lname"] == t), lambda n: n["symptom"])))
    outcome = (F.when(F.col("blank"), "empty_input").when(F.size("tokens") == 0, "no_tokens")
               .when(F.size("matched") == 0, "no_match").otherwise("ok"))
    return (parse_symptoms(requests).select(*own, "blank", "tokens")
            .join(broadcast_catalog(name_lists(symptoms)), F.col("blank") == F.col("no_text"), "left")
            .select(*own, "blank", "tokens", F.sort_array(F.array_distinct(named)).alias("matched"))
            .select(*own, outcome.alias("outcome"), "matched", top_symptoms(F.col("matched"), keep).alias("kept"))
            .repartition("request_id").dropDuplicates(["request_id"]))


def triage_core(requests: DataFrame, profile: DataFrame, keep: int = KEEP,
                carry: tuple[str, ...] = (), extra: tuple[str, ...] = ()) -> DataFrame:
    """``match_symptoms`` with the catalog's facts on each kept symptom, and counts.

    Columns: request_id, user_id, ts, outcome, kept (in keep order, with
    their facts), symptom_summary, remedy_count, doctor_count, can_book, plus
    ``carry`` columns of the request.  ``profile`` is
    ``symptom_profile(...)``; ``extra`` names more of its columns to show in
    each kept symptom.

    The facts of the few kept symptoms are looked up in each request's row,
    after the shuffle, so they never travel.
    """
    return with_facts(match_symptoms(requests, profile, keep, carry), profile, carry, extra, keep)


def with_facts(matched: DataFrame, profile: DataFrame, carry: tuple[str, ...] = (), extra: tuple[str, ...] = (),
               keep: int = KEEP) -> DataFrame:
    """The second half of ``triage_core``: rows as ``match_symptoms`` gives them, with the catalog's facts.

    A row has at most ``keep`` kept symptoms, so one broadcast join for each
    place in that list finds them all without splitting the row.
    """
    facts = ["symptom_id", "priority", "symptom_name", "title", "remedy_ids", "specialties", *extra]
    known = profile.groupBy("symptom_id").agg(F.sort_array(F.collect_list(F.struct(*facts))).alias("facts"))
    rows = matched.select("request_id", "user_id", "ts", "outcome", *carry, "kept")
    for i in range(keep):
        rows = rows.join(broadcast_catalog(known.toDF(f"_id{i}", f"_facts{i}")),
                         F.get("kept", F.lit(i))["symptom_id"] == F.col(f"_id{i}"), "left")
    found = F.flatten(F.array_compact(F.array(*[f"_facts{i}" for i in range(keep)])))
    grouped = rows.select("request_id", "user_id", "ts", "outcome", *carry, found.alias("kept"))
    ok = F.col("outcome") == "ok"
    kept = F.col("kept")
    remedy_ids = F.array_distinct(F.flatten(F.transform(kept, lambda s: s["remedy_ids"])))
    specs = F.array_distinct(F.flatten(F.transform(kept, lambda s: s["specialties"])))
    doctors = F.aggregate(specs, F.lit(0).cast("bigint"), lambda acc, s: acc + s["n_doctors"])
    summary = F.array_join(F.transform(kept, lambda s: s["title"]), ", ")
    return (grouped
            .withColumns({
                "symptom_summary": F.when(ok, summary),
                "remedy_count": F.when(ok, F.size(remedy_ids)).otherwise(0).cast("bigint"),
                "doctor_count": F.when(ok, doctors).otherwise(0).cast("bigint"),
            })
            .withColumn("can_book", F.col("doctor_count") > 0))


TRIAGE_COLUMNS = ["request_id", "user_id", "outcome", "symptom_summary", "remedy_count",
                  "doctor_count", "can_book"]


def triage(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Outcome, summary, remedy and doctor counts and ``can_book`` per request."""
    return triage_core(requests, symptom_profile(catalog)).select(*TRIAGE_COLUMNS)


def named_symptoms(messages: DataFrame, symptoms: DataFrame, keep: int = KEEP) -> DataFrame:
    """Rows as ``match_symptoms`` gives them, for free texts that name symptoms in running words.

    ``messages`` has request_id, user_id, ts and ``message``.  A symptom is
    named where its whole name stands in the text with no letter or digit
    right before or after it, in any case.  Texts that name none are left out.
    The catalog is fixed in size, so every text is searched for all its names.
    """
    name = F.lower(strip("symptom_name"))
    quoted = F.concat(F.lit(r"(?<![\p{L}\p{Nd}])\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                      F.lit(r"\E(?![\p{L}\p{Nd}])"))
    names = symptoms.where(name != "").select(F.array_sort(F.collect_list(F.struct(
        "symptom_id", "priority", name.alias("name"), quoted.alias("pattern"))))).scalar()
    found = F.filter(F.col("names"), lambda n: F.contains(F.col("text"), n["name"]) & F.rlike(F.col("text"), n["pattern"]))
    return (messages.where(F.col("message").isNotNull())
            .select("request_id", "user_id", "ts", F.lower("message").alias("text"), names.alias("names"))
            .select("request_id", "user_id", "ts", F.transform(
                found, lambda n: F.struct(n["symptom_id"].alias("symptom_id"), n["priority"].alias("priority"))).alias("matched"))
            .where(F.size("matched") > 0)
            .withColumn("outcome", F.lit("ok")).withColumn("kept", top_symptoms(F.col("matched"), keep)))


def symptom_summaries(requests: DataFrame, symptoms: DataFrame) -> DataFrame:
    """``triage_core`` as far as the symptoms alone tell: outcome and summary, no remedies or doctors."""
    profile = symptoms.select(
        "symptom_id", F.lower("symptom_name").alias("lname"), "symptom_name", title_case("symptom_name").alias("title"),
        "priority", F.array().cast("array<bigint>").alias("remedy_ids"),
        F.array().cast("array<struct<specialty_id:bigint,n_doctors:bigint>>").alias("specialties"))
    return triage_core(requests, profile).select("request_id", "user_id", "ts", "outcome", "symptom_summary")


def kept_symptoms(core: DataFrame, *more: str) -> DataFrame:
    """One row per (request, kept symptom) of successful requests, with ``pos``
    and the request's columns named in ``more``."""
    return (core.where(F.col("outcome") == "ok")
            .select("request_id", "user_id", "ts", *more, F.posexplode("kept").alias("pos0", "s"))
            .select("request_id", "user_id", "ts", *more, (F.col("pos0") + 1).alias("pos"),
                    F.col("s.symptom_id").alias("symptom_id")))
