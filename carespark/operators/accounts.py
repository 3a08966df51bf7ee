"""Account reconciliation: sign-in and sign-up posts replayed in order.

Replaying posts one by one would be a sequential loop.  The same result
follows from two facts: an email that already has accounts never gets a new
one, and a new email gets exactly one account, made by its first attempt
that may create.  So each attempt needs only the existing accounts with its
email and that email's creating attempt, both equi-joins on the email.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.functions.text import strip, title_case
from carespark.plans.ordering import positions


def sign_in_attempts(web: DataFrame, route: str) -> DataFrame:
    """Auth posts of ``route`` with email, credential and name stripped
    (NULL read as ``''``); doctors' posts keep ``specialty_id``."""
    f = F.col("form")
    return web.where(F.col("route") == route).select(
        "request_id", "ts",
        *[F.coalesce(strip(f[c]), F.lit("")).alias(c) for c in ("email", "credential", "name")],
        f["specialty_id"].alias("specialty_id"))


def replay_sign_ups(attempts: DataFrame, accounts: DataFrame, id_col: str,
                    blocked: Column | None = None, make_name: Column | None = None,
                    above: int = 0) -> DataFrame:
    """Outcome per attempt, as if applied one by one in ``request_id`` order.

    Rules in order: ``matched`` when an account has this exact email and
    credential; ``rejected`` when the name is empty; ``constraint_violation``
    when ``blocked`` holds; ``duplicate_email`` when the email is taken;
    else ``created`` with the next id above the largest existing one and ``above``.
    Returns request_id, outcome, the account id and name, and for created
    rows the email and credential of the new account.
    """
    blocked = blocked if blocked is not None else F.lit(False)
    make_name = make_name if make_name is not None else F.col("name")
    a = attempts.withColumn("_blocked", blocked).withColumn("_new_name", make_name)

    existing = accounts.select(F.col("email").alias("_e"), F.col("credential").alias("_c"),
                               F.col(id_col).alias("_id"), F.col("name").alias("_n"))
    taken = existing.select(F.col("_e").alias("email")).distinct().withColumn("_taken", F.lit(True))
    hit = (existing.groupBy("_e", "_c")
           .agg(F.min_by(F.struct("_id", "_n"), "_id").alias("_hit"))
           .withColumnRenamed("_e", "email").withColumnRenamed("_c", "credential"))

    may_create = (F.col("name") != "") & ~F.col("_blocked")
    creators = (a.join(taken, "email", "left_anti").where(may_create)
                .groupBy("email").agg(F.min_by(F.struct("request_id", "credential", "_new_name"),
                                               "request_id").alias("_cr")))
    top = accounts.select(F.greatest(F.max(id_col), F.lit(above))).scalar()
    numbered = positions(creators.select("email", F.col("_cr.request_id").alias("_cr_req")),
                         [F.col("_cr_req").asc()])
    creators = creators.join(numbered.select("email", (top + F.col("pos")).alias("_new_id")),
                             "email")

    j = (a.join(taken, "email", "left").join(hit, ["email", "credential"], "left")
         .join(creators, "email", "left"))
    is_creator = F.col("request_id") == F.col("_cr.request_id")
    after = F.col("request_id") > F.col("_cr.request_id")
    same_cred = F.col("credential") == F.col("_cr.credential")
    matched_new = F.coalesce(after & same_cred, F.lit(False))
    email_taken = F.col("_taken").isNotNull() | F.coalesce(after, F.lit(False))
    outcome = (F.when(F.col("_hit").isNotNull(), "matched").when(matched_new, "matched")
               .when(F.col("name") == "", "rejected")
               .when(F.col("_blocked"), "constraint_violation")
               .when(email_taken, "duplicate_email")
               .when(F.coalesce(is_creator, F.lit(False)), "created"))
    return j.select(
        "request_id", outcome.alias("outcome"),
        F.when(F.col("_hit").isNotNull(), F.col("_hit._id"))
        .when(matched_new | F.coalesce(is_creator, F.lit(False)), F.col("_new_id")).alias(id_col),
        F.when(F.col("_hit").isNotNull(), F.col("_hit._n"))
        .when(matched_new | F.coalesce(is_creator, F.lit(False)), F.col("_cr._new_name"))
        .alias("name"),
        F.when(F.coalesce(is_creator, F.lit(False)), F.col("email")).alias("new_email"),
        F.when(F.coalesce(is_creator, F.lit(False)), F.col("credential")).alias("new_credential"),
        "specialty_id")


def register_patients(web: DataFrame, patients: DataFrame, above: int = 0) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, new_patients)``; new patients get title-cased names."""
    r = replay_sign_ups(sign_in_attempts(web, "patient_auth"), patients, "user_id",
                        make_name=title_case("name"), above=above)
    created = r.where(F.col("outcome") == "created").select(
        "user_id", "name", F.col("new_email").alias("email"),
        F.col("new_credential").alias("credential"))
    return (r.select("request_id", "outcome", "user_id", "name"),
            patients.unionByName(created))


def register_doctors(web: DataFrame, doctors: DataFrame, above: int = 0) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, new_doctors)``; a sign-up without a specialty id cannot
    create a doctor, and new doctors start unrated and available."""
    r = replay_sign_ups(sign_in_attempts(web, "doctor_auth"), doctors, "doctor_id",
                        blocked=F.col("specialty_id").isNull(), above=above)
    created = r.where(F.col("outcome") == "created").select(
        "doctor_id", "name", "specialty_id", F.lit(0.0).alias("rating"),
        F.lit(0).cast("bigint").alias("experience"), F.lit("Available").alias("availability"),
        F.col("new_email").alias("email"), F.col("new_credential").alias("credential"))
    filled = created.select(*[created[c] if c in created.columns
                              else F.lit(None).cast(doctors.schema[c].dataType).alias(c)
                              for c in doctors.columns])
    return (r.select("request_id", "outcome", "doctor_id", "name"),
            doctors.unionByName(filled))


def email_collisions(patients: DataFrame) -> DataFrame:
    """Accounts whose emails are equal after stripping and lower-casing."""
    norm = F.lower(strip("email"))
    return (patients.where(F.col("email").isNotNull())
            .groupBy(norm.alias("normalized_email"))
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.array_sort(F.collect_list("user_id")).alias("user_ids"),
                 F.count_distinct("email").alias("variants"))
            .where(F.col("accounts") >= 2))


def failed_sign_ins(web: DataFrame, patients: DataFrame, doctors: DataFrame) -> DataFrame:
    """Per account kind, email and day: attempts naming a stored email with
    a credential no account with that email has."""
    parts = []
    for kind, route, accounts in (("patient", "patient_auth", patients),
                                  ("doctor", "doctor_auth", doctors)):
        att = sign_in_attempts(web, route)
        emails = accounts.select("email").distinct()
        pairs = accounts.select("email", "credential").distinct().withColumn("_ok", F.lit(True))
        failed = (att.join(emails, "email", "left_semi")
                  .join(pairs, ["email", "credential"], "left")
                  .where(F.col("_ok").isNull()))
        parts.append(failed.groupBy(F.lit(kind).alias("account_kind"), "email",
                                    F.to_date("ts").alias("day"))
                     .agg(F.count(F.lit(1)).alias("failures")))
    return parts[0].unionByName(parts[1])
