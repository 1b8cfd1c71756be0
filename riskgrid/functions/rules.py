"""Ordered keyword rules held as data, compiled into one CASE column.

A rule list is data, so a new city needs a new list and no new code. Terms are
case-sensitive literal substrings; a term that starts with '=' must equal the
whole value. Each compiled rule list is a single ``CASE WHEN`` expression,
evaluated in whole-stage generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgrid.functions.text import contains_any

HIGH, MEDIUM, LOW = 100, 50, 20


# ---------------------------------------------------------------------------
# Severity by offence type (typed feed). Per type: description terms that
# raise the score, terms that must be absent, the score when they match and
# the score otherwise. A type with one score lists no terms. Any type not
# listed is an error (null severity, error flag).
# ---------------------------------------------------------------------------
@dataclass(frozen=True)
class TypeRule:
    primary_type: str
    then: int
    otherwise: int | None = None
    any_of: tuple[str, ...] = ()
    none_of: tuple[str, ...] = ()


# Severity by type: (type, then, else, description terms[, excluded terms]).
SEVERITY_BY_TYPE = (
    TypeRule("THEFT", MEDIUM, LOW, ("=PURSE-SNATCHING", "=POCKET-PICKING", "=FROM_BUILDING")),
    TypeRule("BATTERY", HIGH, MEDIUM, ("AGG",), ("DOMESTIC",)),
    TypeRule("NARCOTICS", HIGH, MEDIUM, ("DEL", "CONSPIRACY")),
    TypeRule("ASSAULT", HIGH, MEDIUM, ("AGG",)),
    TypeRule("ROBBERY", HIGH, MEDIUM, ("AGG", "ARMED")),
    TypeRule("BURGLARY", HIGH, MEDIUM, ("INVASION",)),
    TypeRule("CRIMINAL TRESPASS", HIGH, MEDIUM, ("RESIDENCE",)),
    TypeRule("WEAPONS VIOLATION", HIGH, MEDIUM, ("USE", "SALE")),
    TypeRule("CONCEALED CARRY LICENSE VIOLATION", HIGH, MEDIUM, ("INFLUENCE",)),
    TypeRule("PUBLIC PEACE VIOLATION", HIGH, MEDIUM, ("ARSON", "BOMB", "MOB", "RECKLESS")),
    TypeRule("OTHER OFFENSE", HIGH, LOW, ("ARSON", "GUN", "PAROLE", "SEX", "VOILENT")),
    TypeRule("MOTOR VEHICLE THEFT", HIGH, LOW, ("AUTO",)),
    TypeRule("INTERFERENCE WITH PUBLIC OFFICER", HIGH, LOW, ("OBSTRUCT",)),
    TypeRule("STALKING", HIGH, LOW, ("AGG",)),
    TypeRule("SEX OFFENSE", HIGH, LOW, ("CHILD", "CRIM", "INDECEN")),
    TypeRule("LIQUOR LAW VIOLATION", HIGH, LOW, ("MINOR",)),
    TypeRule("ARSON", HIGH),
    TypeRule("CRIM SEXUAL ASSAULT", HIGH),
    TypeRule("HOMICIDE", HIGH),
    TypeRule("HUMAN TRAFFICKING", HIGH),
    TypeRule("KIDNAPPING", HIGH),
    TypeRule("NON-CRIMINAL (SUBJECT SPECIFIED)", HIGH),
    TypeRule("OFFENSE INVOLVING CHILDREN", HIGH),
    TypeRule("PROSTITUTION", HIGH),
    TypeRule("INTIMIDATION", MEDIUM),
    TypeRule("OBSCENITY", MEDIUM),
    TypeRule("OTHER NARCOTIC VIOLATION", MEDIUM),
    TypeRule("PUBLIC INDECENCY", MEDIUM),
    TypeRule("CRIMINAL DAMAGE", LOW),
    TypeRule("DECEPTIVE PRACTICE", LOW),
    TypeRule("GAMBLING", LOW),
    TypeRule("NON-CRIMINAL", LOW),
)


def severity_by_type(primary_type: Column, description: Column, rules=SEVERITY_BY_TYPE) -> Column:
    """20, 50 or 100 from an exact offence type and description terms; null for unknown types."""
    expr = None
    for rule in rules:
        if rule.any_of:
            hit = contains_any(description, rule.any_of)
            if rule.none_of:
                hit = hit & ~contains_any(description, rule.none_of)
            score = F.when(hit, F.lit(rule.then)).otherwise(F.lit(rule.otherwise))
        else:
            score = F.lit(rule.then)
        cond = primary_type == F.lit(rule.primary_type)
        expr = F.when(cond, score) if expr is None else expr.when(cond, score)
    return expr.cast("int")


# ---------------------------------------------------------------------------
# Ordered rules on one text value (free-text offences, premises). A rule has
# an optional guard (terms that must match), ordered cases of (terms, result),
# and a result for "guard matched but no case did"; None there means the
# value falls through to the next rule.
# ---------------------------------------------------------------------------
@dataclass(frozen=True)
class OrderedRule:
    cases: tuple[tuple[tuple[str, ...], object], ...]
    guard: tuple[str, ...] = ()
    otherwise: object = None
    name: str = field(default="")


# Severity by free text, in order; the first decisive rule wins, default 20.
SEVERITY_BY_TEXT = (
    OrderedRule(guard=("VEH",), cases=(
        (("THEFT FROM", "BURGLARY FROM"), LOW),
        (("STOLEN",), MEDIUM),
        (("THROWING", "SHOTS FIRED"), HIGH),
    ), otherwise=None, name="vehicle"),
    OrderedRule(guard=("THEFT",), cases=(
        (("PETTY", "DEFRAUD"), LOW),
        (("GRAND",), MEDIUM),
        (("PERSON",), HIGH),
    ), otherwise=LOW, name="theft"),
    OrderedRule(cases=((
        ("BIGAMY", "BIKE", "BLOCKING", "BRIBERY",
         "CONTRIBUTING", "DOCUMENT WORTHLESS ($200 & UNDER)", "DOCUMENT WORTHLESS ($200.01 & OVER)",
         "FALSE IMPRISONMENT", "ORAL COPULATION", "OTHER MISCELLANEOUS CRIME", "SHOPLIFTING - ATTEMPT",
         "TILL TAP - ATTEMPT", "TILL TAP - PETTY ($950 & UNDER)", "TRESPASSING",
         "UNAUTHORIZED COMPUTER ACCESS"), LOW),), name="low list"),
    OrderedRule(cases=((
        ("BUNCO", "BURGLARY", "CONTEMPT OF COURT", "COUNTERFEIT",
         "CREDIT CARDS", "CRUELTY TO ANIMALS", "DISRUPT SCHOOL", "DRIVING WITHOUT OWNER CONSENT (DWOC)",
         "DRUNK ROLL", "FAILURE TO DISPERSE", "FAILURE TO YIELD", "FORGERY",
         "INDECENT EXPOSURE", "PICKPOCKET", "PURSE SNATCHING", "ROBBERY",
         "TELEPHONE"), MEDIUM),), name="medium list"),
    OrderedRule(cases=(
        (("VANDALISM - FELONY",), MEDIUM),
        (("VANDALISM - MISDEAMEANOR",), LOW),
    ), name="vandalism"),
    OrderedRule(guard=("CHILD",), cases=(
        (("ANNOYING",), LOW),
        (("SIMPLE",), MEDIUM),
    ), otherwise=HIGH, name="child"),
    OrderedRule(guard=("SEX",), cases=((("INC MUTUAL CONSENT",), LOW),), otherwise=HIGH, name="sex"),
    OrderedRule(guard=("WEAPON",), cases=((("NO WEAPON DISPLAYED",), LOW),), otherwise=MEDIUM,
                name="weapon"),
    OrderedRule(cases=(
        (("DISCHARGE FIREARMS", "SHOTS FIRED", "FIREARMS RESTRAINING ORDER"), HIGH),
        (("REPLICA FIREARMS",), MEDIUM),
    ), name="firearms"),
    OrderedRule(cases=((
        ("ABORTION/ILLEGAL", "ARSON", "ASSAULT", "BATTERY",
         "BOAT - STOLEN", "BOMB SCARE", "CHILD PORNOGRAPHY", "CONSPIRACY",
         "CRIMINAL HOMICIDE", "CRM AGNST CHLD", "DISTURBING THE PEACE", "DRUGS, TO A MINOR",
         "EXTORTION", "FALSE POLICE REPORT", "HUMAN TRAFFICKING", "ILLEGAL DUMPING",
         "INCITING A RIOT", "KIDNAPPING", "LETTERS, LEWD", "LEWD CONDUCT",
         "LYNCHING", "MANSLAUGHTER, NEGLIGENT", "PANDERING", "PEEPING TOM",
         "PIMPING", "PROWLER", "RAPE", "RECKLESS DRIVING",
         "RESISTING ARREST", "STALKING", "THREATENING PHONE CALLS/LETTERS", "TRAIN WRECKING",
         "VIOLATION OF COURT ORDER", "VIOLATION OF RESTRAINING ORDER",
         "VIOLATION OF TEMPORARY RESTRAINING ORDER"), HIGH),), name="high list"),
)
SEVERITY_BY_TEXT_DEFAULT = LOW


# Premise categories, in order; the first match wins, default OTHER.
PREMISE_CATEGORIES = (
    OrderedRule(cases=((("HOUSE", "RESIDENCE", "=SINGLE FAMILY DWELLING"), "INDOOR_RESIDENTIAL_HOME"),)),
    OrderedRule(cases=((("CONDOMINIUM", "=APARTMENT", "=MULTI-UNIT DWELLING (APARTMENT, DUPLEX, ETC)"),
                        "INDOOR_RESIDENTIAL_APT"),)),
    OrderedRule(cases=((("SCHOOL",), "INDOOR_SCHOOL"),)),
    OrderedRule(cases=((("HOTEL", "MOTEL"), "INDOOR_COMMERCIAL_HOTEL"),)),
    OrderedRule(cases=((("BAR", "BUSINESS", "CLUB", "GAS STATION", "MALL", "MARKET", "MART",
                         "RESTAURANT", "RETAIL", "SALON", "SHOP", "STORE", "TAVERN"),
                        "INDOOR_COMMERCIAL_STORE"),)),
    OrderedRule(cases=((("BUILDING", "CENTER", "FACILITY", "INDUSTRIAL", "OFFICE"),
                        "INDOOR_COMMERCIAL_BUILDING_OFFICE_INDUSTRIAL"),)),
    OrderedRule(cases=((("=STREET",), "OUTDOOR_PUBLIC_STREET"),)),
    OrderedRule(cases=((("=SIDEWALK",), "OUTDOOR_PUBLIC_SIDEWALK"),)),
    OrderedRule(cases=((("=ALLEY",), "OUTDOOR_PUBLIC_ALLEY"),)),
    OrderedRule(cases=((("GARDEN", "PARK"), "OUTDOOR_PUBLIC_OPENSPACE"),)),
    OrderedRule(cases=((("GARAGE", "LOT", "PARKING"), "OUTDOOR_PUBLIC_PARKING_LOT_GARAGE"),)),
    OrderedRule(cases=((("BUS", "CTA", "MTA", "SUBWAY", "TRAIN"), "OUTDOOR_PUBLIC_TRANSIT"),)),
    OrderedRule(cases=((("DRIVEWAY", "PORCH", "YARD"), "OUTDOOR_PRIVATE_YARD"),)),
    OrderedRule(cases=((("VEHICLE",), "VEHICLE"),)),
)
PREMISE_DEFAULT = "OTHER"
# A missing premise is read as this text before the rules apply.
PREMISE_NULL_TEXT = "NAN"


def _branches(value: Column, rules):
    """(condition, result, rule number) triples in evaluation order."""
    out = []
    for number, rule in enumerate(rules, start=1):
        guard = contains_any(value, rule.guard) if rule.guard else None
        for terms, result in rule.cases:
            cond = contains_any(value, terms)
            out.append((cond if guard is None else guard & cond, result, number))
        if rule.otherwise is not None and guard is not None:
            out.append((guard, rule.otherwise, number))
    return out


def apply_ordered_rules(value: Column, rules, default) -> Column:
    """The first decisive rule's result, or ``default``."""
    expr = None
    for cond, result, _ in _branches(value, rules):
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    return expr.otherwise(F.lit(default))


def matched_rule(value: Column, rules) -> Column:
    """Number (1-based) of the decisive rule, or null when the default applies."""
    expr = None
    for cond, _, number in _branches(value, rules):
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr


def severity_by_text(description: Column) -> Column:
    return apply_ordered_rules(description, SEVERITY_BY_TEXT, SEVERITY_BY_TEXT_DEFAULT).cast("int")


def premise_category(premise: Column) -> Column:
    value = F.coalesce(premise, F.lit(PREMISE_NULL_TEXT))
    return apply_ordered_rules(value, PREMISE_CATEGORIES, PREMISE_DEFAULT)
