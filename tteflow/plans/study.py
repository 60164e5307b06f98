"""The study's stage tables, built lazily from the raw extracts.

``Study`` wires the operators into the analysis pipeline:

    registry + history + vital status -> eligible operations (cohort)
    cohort -> one row per subject with baseline covariates
    subjects + crosswalk + admissions -> admissions inside follow-up
    linked admissions + code sets -> composite and competing endpoints
    subjects + crosswalk + pharmacy -> discharge medication flags
    heart-failure admissions -> transfers removed -> counting intervals

Every method returns a DataFrame; nothing is collected.  The subject table,
the classified admissions and the recurrent-event intervals are read by many
later steps, so they are written once to the checkpoint folder and read back
(see ``write_stage``); the other stages stay lazy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tteflow.functions import clinical as C
from tteflow.functions.columns import flag, in_set
from tteflow.operators.linkage import classify_by_codes, events_in_window, first_by_key
from tteflow.operators.windows import split_row_number
from tteflow.session import write_stage
from tteflow.sources.extracts import Extracts

# Eligibility steps in order: (step number, name).
ELIGIBILITY_STEPS = [
    (1, "hxchf_known"),
    (2, "lvcgrade_known"),
    (3, "bypass_without_valve"),
    (4, "not_nstemi"),
    (5, "after_2005"),
    (6, "priority_not_3"),
    (7, "normal_without_mitral"),
    (8, "cohort_assigned"),
]

# Earliest surgery date that is eligible (strictly after this day).
INDEX_AFTER = "2005-01-01"
# Days per year for the mortality time scale, and its offset in years.
MORTALITY_YEAR, MORTALITY_OFFSET = 365.25, 0.1
# Days per year for the admission endpoints, with one day added to the time.
ENDPOINT_YEAR = 365.24
# Minimum days between heart-failure admissions; closer ones are transfers.
TRANSFER_GAP_DAYS = 7

COHORT_COLUMNS = [
    "record_id", "scrssn", "surgdate", "disd", "hxchf", "lvef", "nyha", "cohort",
    "act_last_dt", "fupdays", "fupyears", "died",
]
SUBJECT_COLUMNS = [
    "scrssn", "record_id", "cohort", "surgdate", "fupdays", "fupyears", "died", "age",
    "sex", "diabetes", "bmi", "obese", "wtkg", "gfr_cg", "ckd", "anemia", "race_mod",
    "prior_mi", "smoking", "priorstroke", "priorpci", "afib", "grafts",
]
LINKED_COLUMNS = [
    "scrssn", "inpatientsid", "patientsid", "admitdatetime", "principaldiagnosisicd9sid",
    "principaldiagnosisicd10sid", "surgdate", "act_last_dt", "days",
]


def eligibility_predicates() -> list[Column]:
    """Null-safe predicates of the eligibility steps, in order."""
    return [
        F.col("hxchf").isNotNull(),
        F.col("lvcgrade").isNotNull(),
        (F.col("cabg") == 1) & (F.col("valve") == 0),
        F.col("nstemi") == 0,
        F.coalesce(F.col("surgdate") > F.lit(INDEX_AFTER).cast("date"), F.lit(False)),
        F.col("priority").isNotNull() & (F.col("priority") != 3),
        ~((F.coalesce(F.col("cohort"), F.lit("")) == "normal") & in_set("mitreg", [2, 3])),
        F.col("cohort").isNotNull(),
    ]


def _memo(method):
    """Build a stage DataFrame once per ``Study`` and argument set."""
    name = method.__name__

    def wrapper(self, *args, **kwargs):
        frozen = tuple(tuple(a) if isinstance(a, list) else a for a in args)
        key = (name, frozen, tuple(sorted(kwargs.items())))
        if key not in self._built:
            self._built[key] = method(self, *args, **kwargs)
        return self._built[key]

    wrapper.__name__ = name
    wrapper.__doc__ = method.__doc__
    return wrapper


class Study:
    """Lazy stage tables of the study for one folder of extracts.

    Each stage is built once per instance, so a query that needs the subject
    table twice shares one plan (and Spark reuses its exchanges).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.x = Extracts(spark, folder)
        self._built: dict = {}

    def write_stages(self, *names: str) -> None:
        """Write the named stage tables, in order; later stages read them back."""
        for name in names:
            self._built[(name, (), ())] = write_stage(getattr(self, name)(), name)

    # ------------------------------------------------------------------ cohort
    @_memo
    def labelled_operations(self) -> DataFrame:
        """Every registry operation with history, phenotype and code flags.

        Adds ``steps_passed``: how many eligibility steps, in order, it meets.
        """
        hist = first_by_key(
            self.x.history.select("scrssn", "history_id", "hxchf"), ["scrssn"], ["history_id"]
        ).select("scrssn", "hxchf")
        ops = self.x.registry.join(hist, "scrssn", "left")
        ops = ops.withColumns({
            "lvef": C.lvef_band(), "nyha": C.nyha_class(), "cabg": C.cabg_flag(),
            "valve": C.valve_flag(), "nstemi": C.nstemi_flag(),
        })
        ops = ops.withColumn(
            "cohort", C.phenotype(F.col("lvef"), F.col("hxchf"), F.col("curdiur"), F.col("nyha"))
        )
        passed = F.lit(len(ELIGIBILITY_STEPS))
        for i, pred in reversed(list(enumerate(eligibility_predicates()))):
            passed = F.when(~pred, F.lit(i)).otherwise(passed)
        return ops.withColumn("steps_passed", passed)

    @_memo
    def cohort_full(self) -> DataFrame:
        """Eligible operations with all registry columns and follow-up."""
        ops = self.labelled_operations().where(F.col("steps_passed") == len(ELIGIBILITY_STEPS))
        vital = self.x.vital.select("scrssn", "act_last_dt", "living_ind")
        out = ops.join(vital, "scrssn", "left")
        fupdays = F.datediff(F.to_date("act_last_dt"), F.col("surgdate"))
        return out.withColumns({
            "fupdays": fupdays,
            "fupyears": fupdays / MORTALITY_YEAR + MORTALITY_OFFSET,
            "died": F.when(F.col("living_ind") == 1, 0).when(F.col("living_ind").isNotNull(), 1),
        })

    def cohort(self) -> DataFrame:
        """The cohort table: one row per eligible operation."""
        return self.cohort_full().select(*COHORT_COLUMNS)

    def attrition(self) -> DataFrame:
        """Operations and subjects left after each eligibility step.

        Each operation carries the number of steps it passes; subjects take
        their best operation.  Two small aggregates replace one distinct count
        per step.
        """
        ops = self.labelled_operations().select("scrssn", "steps_passed")
        by_rows = ops.groupBy("steps_passed").agg(F.count(F.lit(1)).alias("n"))
        by_subj = (
            ops.groupBy("scrssn").agg(F.max("steps_passed").alias("steps_passed"))
            .groupBy("steps_passed").agg(F.count(F.lit(1)).alias("s"))
        )
        names = [(0, "all")] + ELIGIBILITY_STEPS
        steps = self.spark.createDataFrame(names, "step_no int, step string")
        counts = (
            steps.join(by_rows, steps["step_no"] == by_rows["steps_passed"], "left").drop("steps_passed")
            .join(by_subj, steps["step_no"] == by_subj["steps_passed"], "left").drop("steps_passed")
            .fillna(0, subset=["n", "s"])
        )
        # Nine rows: operations passing at least k steps is a suffix sum.
        w = Window.orderBy(F.col("step_no").desc()).rowsBetween(Window.unboundedPreceding, 0)
        return counts.select(
            "step_no", "step",
            F.sum("n").over(w).cast("bigint").alias("rows_left"),
            F.sum("s").over(w).cast("bigint").alias("subjects_left"),
        ).orderBy("step_no")

    # ---------------------------------------------------------------- subjects
    @_memo
    def subjects_full(self) -> DataFrame:
        """One row per subject at the first eligible operation, all covariates."""
        cohort = self.cohort_full().drop("steps_passed")
        first = first_by_key(cohort, ["scrssn"], ["surgdate", "record_id"])
        first = first.withColumns({
            "bmi": C.bmi(), "wtkg": C.weight_kg(), "anemia": C.anemia(),
            "race_mod": C.race_group(), "prior_mi": C.nonzero_flag("priormi"),
            "smoking": C.nonzero_flag("csmok"),
            "priorstroke": C.history_flag(C.PRIOR_STROKE_ICD),
            "priorpci": C.history_flag(C.PRIOR_PCI_ICD),
            "afib": C.history_flag(C.AFIB_ICD), "grafts": C.grafts_group(),
        })
        first = first.withColumns({
            "obese": flag(F.col("bmi") > 30),
            "gfr_cg": C.cockcroft_gault("age", F.col("wtkg"), "cr", "sex"),
        })
        first = first.withColumn("ckd", flag(F.col("gfr_cg") < 60))
        return write_stage(first, "subjects")

    def subjects(self) -> DataFrame:
        return self.subjects_full().select(*SUBJECT_COLUMNS)

    # ----------------------------------------------------------------- linkage
    @_memo
    def subject_keys(self, cols: list[str]) -> DataFrame:
        """Record keys of cohort subjects with the subject columns ``cols``."""
        subj = self.subjects_full().select("scrssn", *cols)
        cw = self.x.crosswalk.select("patientsid", "scrssn").where(F.col("scrssn").isNotNull())
        return cw.join(subj, "scrssn", "inner")

    @_memo
    def linked_admissions(self, closed: bool = False) -> DataFrame:
        """Admissions of cohort subjects strictly inside follow-up.

        ``closed`` also keeps admissions on the last-contact day.
        """
        keys = self.subject_keys(["surgdate", "act_last_dt"])
        adm = self.x.admissions.select(
            "inpatientsid", "patientsid", "admitdatetime",
            "principaldiagnosisicd9sid", "principaldiagnosisicd10sid",
        ).withColumn("_adate", F.to_date("admitdatetime"))
        linked = events_in_window(
            adm, keys, "patientsid", F.col("_adate"), F.col("surgdate"),
            F.to_date("act_last_dt"), closed_end=closed,
        )
        linked = linked.withColumn("days", F.datediff(F.col("_adate"), F.col("surgdate")))
        return linked.dropDuplicates(["scrssn", "inpatientsid"]).select(*LINKED_COLUMNS)

    @_memo
    def classified_admissions(self, closed: bool = False) -> DataFrame:
        """Linked admissions with ``is_hf`` and ``is_mi`` by principal diagnosis."""
        out = classify_by_codes(
            self.linked_admissions(closed) if closed else self.linked_admissions(), self.x.dx_codes,
            {"ICD9": "principaldiagnosisicd9sid", "ICD10": "principaldiagnosisicd10sid"},
        )
        return write_stage(out, "classified_admissions")

    @_memo
    def admission_classes(self) -> DataFrame:
        """Every distinct stay labelled heart failure and/or infarction."""
        adm = self.x.admissions.select(
            "inpatientsid", "patientsid", "admitdatetime",
            "principaldiagnosisicd9sid", "principaldiagnosisicd10sid",
        ).dropDuplicates(["inpatientsid"])
        out = classify_by_codes(
            adm, self.x.dx_codes,
            {"ICD9": "principaldiagnosisicd9sid", "ICD10": "principaldiagnosisicd10sid"},
        )
        return out.select("inpatientsid", "patientsid", "admitdatetime", "is_hf", "is_mi")

    @_memo
    def first_events(self) -> DataFrame:
        """Per subject with linked admissions: first heart-failure and infarction day."""
        adm = self.classified_admissions()
        return adm.groupBy("scrssn").agg(
            F.min(F.when(F.col("is_hf") == 1, F.col("days"))).alias("readmit_time"),
            F.min(F.when(F.col("is_mi") == 1, F.col("days"))).alias("mi_time"),
        )

    # --------------------------------------------------------------- endpoints
    @_memo
    def endpoints_full(self) -> DataFrame:
        """Subjects with both the composite and the competing endpoint."""
        subj = self.subjects_full()
        out = subj.join(self.first_events(), "scrssn", "left")
        hf = F.col("readmit_time").isNotNull()
        mi = F.col("mi_time").isNotNull()
        died = F.col("died") == 1
        comp_years = (F.col("comp_time") + 1) / ENDPOINT_YEAR
        out = out.withColumns({
            "hf_readmit": hf.cast("int"),
            "event": F.when(hf | died, 1).otherwise(0),
            "comp_time": F.coalesce(F.col("readmit_time"), F.col("fupdays")),
            "mi_readmit": mi.cast("int"),
            "compete_event": F.when(mi, 1).when(died, 2).otherwise(0),
            "compete_time": F.when(mi, F.col("mi_time")).otherwise(F.col("fupdays")),
        })
        out = out.withColumns({
            "comp_years": comp_years,
            "compete_years": (F.col("compete_time") + 1) / ENDPOINT_YEAR,
        })
        return out.withColumn(
            "event10", F.when(F.col("comp_years") > 10, 0).otherwise(F.col("event"))
        )

    def composite(self) -> DataFrame:
        return self.endpoints_full().select(
            "scrssn", "cohort", "readmit_time", "hf_readmit", "event", "comp_time",
            "comp_years", "event10",
        )

    def competing(self) -> DataFrame:
        return self.endpoints_full().select(
            "scrssn", "cohort", "mi_readmit", "mi_time", "compete_event", "compete_time",
            "compete_years",
        )

    # ------------------------------------------------------------- medications
    @_memo
    def medication_flags(self) -> DataFrame:
        """Per subject: 1 when a class was dispensed in (surgery, discharge]."""
        keys = self.subject_keys(["surgdate", "disd"])
        acts = self.x.medications.select(
            "patientsid", "drug_class", F.to_date("actiondatetime").alias("_d")
        )
        hits = events_in_window(
            acts, keys, "patientsid", F.col("_d"), F.col("surgdate"), F.col("disd"),
            closed_end=True,
        )
        per_subject = hits.groupBy("scrssn").agg(
            *[F.max((F.col("drug_class") == c).cast("int")).alias(c) for c in C.DRUG_CLASSES]
        )
        subj = self.subjects_full().select("scrssn", "cohort")
        out = subj.join(per_subject, "scrssn", "left").fillna(0, subset=C.DRUG_CLASSES)
        gdmt = ((F.col("ace") + F.col("spiro") + F.col("betablocker")) >= 2).cast("int")
        return out.withColumn("gdmt", gdmt).select("scrssn", "cohort", *C.DRUG_CLASSES, "gdmt")

    # ---------------------------------------------------------- recurrent events
    @_memo
    def hf_admission_sequence(self) -> DataFrame:
        """Each subject's heart-failure admissions in order, transfers marked.

        The transfer rule depends only on the sequence of days: a stay is kept
        when it is the first of its day and that day lies at least the gap
        after the previous admission day.  The per-subject window therefore
        runs over distinct days (at most one row per day, however many stays a
        subject has); stays within a day are numbered by ``split_row_number``,
        which spreads a (subject, day) with very many stays over several tasks.
        """
        hf = self.classified_admissions().where(F.col("is_hf") == 1).select("scrssn", "inpatientsid", "days")
        per_day = hf.groupBy("scrssn", "days").agg(F.count(F.lit(1)).alias("_n"))
        w = Window.partitionBy("scrssn").orderBy("days")
        before = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        prev = F.lag("days").over(w)
        per_day = per_day.select(
            "scrssn", "days", before.alias("_before"),
            (prev.isNull() | ((F.col("days") - prev) >= TRANSFER_GAP_DAYS)).alias("_day_kept"),
        )
        hf = split_row_number(hf, ["scrssn", "days"], ["inpatientsid"], "_within")
        out = hf.join(per_day, ["scrssn", "days"])
        kept = ((F.col("_within") == 1) & F.col("_day_kept")).cast("int")
        return out.select(
            "scrssn", "inpatientsid", "days",
            (F.col("_before") + F.col("_within")).cast("int").alias("ordinal"), kept.alias("kept"),
        )

    @_memo
    def recurrent_intervals(self) -> DataFrame:
        """Counting-process intervals cut at kept heart-failure admissions.

        Each subject's follow-up ``(0, fupdays + 1]`` is cut at every kept
        admission day inside it; ``chf`` marks intervals ending in one.  One
        union and one window by subject replace repeated interval merges.
        Subjects with missing or non-positive follow-up have no intervals.
        """
        subj = self.subjects_full().select("scrssn", "cohort", "fupdays", "died").where(
            F.col("fupdays").isNotNull() & (F.col("fupdays") + 1 > 0)
        )
        kept = self.hf_admission_sequence().where(F.col("kept") == 1).select("scrssn", "days")
        cuts = (
            kept.join(subj.select("scrssn", "fupdays"), "scrssn", "inner")
            .where((F.col("days") > 0) & (F.col("days") <= F.col("fupdays") + 1))
            .select("scrssn", F.col("days").alias("t"), F.lit(1).alias("chf"))
        )
        ends = subj.select("scrssn", (F.col("fupdays") + 1).alias("t"), F.lit(0).alias("chf"))
        points = cuts.unionByName(ends).groupBy("scrssn", "t").agg(F.max("chf").alias("chf"))
        w = Window.partitionBy("scrssn").orderBy("t")
        out = points.withColumn("tstart", F.coalesce(F.lag("t").over(w), F.lit(0)))
        out = out.join(subj.select("scrssn", "cohort", "died"), "scrssn", "inner")
        out = out.select(
            "scrssn", "cohort", F.col("tstart").cast("int").alias("tstart"),
            F.col("t").cast("int").alias("tstop"), F.col("chf").cast("int").alias("chf"), "died",
        )
        return write_stage(out, "recurrent_intervals")
