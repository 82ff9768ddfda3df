"""Business classification rules for shifts, species, categories, conditions, equipment and flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, hour, lit, when

from pawledger.functions.text import equals_any, first_matching_label, strip

Rules = Mapping[str, Sequence[str]]

OTHERS = "Others"
SHIFTS = ("Day", "Night")
SPECIES_GROUPS = ("Canine", "Feline", OTHERS)
STOCK_STATUSES = ("negative", "out", "low", "adequate")

# First and last hour of the day shift, inclusive.
DAY_SHIFT_HOURS = (9, 20)

# Keywords that map a raw plan category to a standard category. Earlier categories take precedence.
CATEGORY_RULES: Rules = {
    "Prescription": (
        "prescript",
        "pharmacy",
        "medicine",
        "drug",
        "parenteral",
        "antibiotic",
        "antiparasit",
        "parasiticide",
        "preventive",
        "vaccine",
        "tab",
        "syrup",
        "vial",
    ),
    "Laboratory": (
        "lab",
        "blood",
        "test",
        "diagnost",
        "x-ray",
        "scan",
        "ultra",
        "radiograph",
        "imag",
        "patho",
        "serology",
        "hematology",
        "radiology",
    ),
    "Hospitalization": (
        "hospit",
        "ipd",
        "board",
        "stay",
        "cag",
        "ward",
        "kennel",
        "surgery",
        "procedure",
        "soft tissue",
        "anaesth",
        "fluids",
    ),
    "Consultation": ("consult", "opd", "visit", "examin", "check", "review", "follow"),
    "Food": ("food", "diet", "feed", "treat", "nutr", "kibble", "can", "pet shop"),
    "Grooming": ("groom", "bath", "clip", "spa", "trim", "wash", "hair", "nail"),
}
STANDARD_CATEGORIES = (*CATEGORY_RULES, OTHERS)

# Keywords that map a visit reason to a medical condition. Earlier conditions take precedence.
CONDITION_RULES: Rules = {
    "Skin issues": ("skin",),
    "Vomiting": ("vomit",),
    "Limping/leg": ("limp",),
    "Not doing well": ("not doing well",),
    "Ear issues": ("ear",),
    "Not eating": ("not eat",),
    "Diarrhea": ("diarr",),
    "Fever": ("fever",),
}

# Billed item names, or substrings of them, that identify each type of equipment.
XRAY_ITEMS = ("X-ray", "x-ray x 2 views", "x-ray x 3 views", "X-ray Print")
ULTRASOUND_KEYWORDS = ("ltrasound", "FAST")
LASER_ITEMS = ("Laser Therapy upto 5 mins",)

# Raw plan categories for medicines.
MEDICINE_CATEGORIES = (
    "Prescription",
    "Prescription 12%",
    "Prescription 18%",
    "Pharmacy",
)

# Values of the no-show flag that are treated as true.
NO_SHOW_VALUES = ("TRUE", "1", "Yes")


def in_day_shift(timestamp: Column | str) -> Column:
    return hour(timestamp).between(*DAY_SHIFT_HOURS)


def shift_label(is_day: Column) -> Column:
    return when(is_day, "Day").otherwise("Night")


def species_group(species: str = "patient_species") -> Column:
    """Return Canine or Feline on a case-sensitive match after trimming whitespace, otherwise Others."""
    name = strip(species)
    return when(name.isin("Canine", "Feline"), name).otherwise(OTHERS)


def standardize_category(
    category: str = "plan_category_name", rules: Rules = CATEGORY_RULES
) -> Column:
    return coalesce(first_matching_label(category, rules), lit(OTHERS))


def is_pharmacy_item() -> Column:
    """Check whether ``std_category`` is Prescription. All other items, including food, count as services."""
    return col("std_category") == "Prescription"


def condition_group(
    reason: str = "reason_for_visit_name", rules: Rules = CONDITION_RULES
) -> Column:
    """Map a visit reason to a medical condition. Returns null if no rule matches, as for routine visits."""
    return first_matching_label(reason, rules)


def equipment(item_name: str = "plan_item_name") -> Column:
    """Map a billed item to the equipment it uses. Returns null for most items."""
    return (
        when(equals_any(item_name, *XRAY_ITEMS), "X-ray")
        .when(equals_any(item_name, *LASER_ITEMS), "Laser")
        .otherwise(first_matching_label(item_name, {"Ultrasound": ULTRASOUND_KEYWORDS}))
    )


def stock_status() -> Column:
    onhand_qty = col("onhand_qty")
    return (
        when(onhand_qty < 0, "negative")
        .when(onhand_qty == 0, "out")
        .when(onhand_qty <= col("threshold_qty"), "low")
        .otherwise("adequate")
    )


def below_reorder_point() -> Column:
    """Check whether stock is below a positive reorder threshold.

    Unlike status ``low``, this includes out-of-stock items and excludes stock exactly at the threshold.
    """
    threshold = col("threshold_qty")
    return (threshold > 0) & (col("onhand_qty") < threshold)


def is_line_cancelled() -> Column:
    """Parse an invoice line's cancelled flag as a boolean. Returns null unless it is TRUE or FALSE."""
    return when(
        equals_any("cancelled", "TRUE", "FALSE"), equals_any("cancelled", "TRUE")
    )


def is_no_show() -> Column:
    return coalesce(equals_any("is_no_show", *NO_SHOW_VALUES), lit(False))
