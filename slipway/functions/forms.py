"""Extract answers from submitted forms, stored as ordered arrays of `{label, value}` structs.

Labels can be missing or duplicated, so forms are never converted to maps. Some answers have no
label of their own and are looked up by position: a child's birth date follows the child's name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_size,
    concat,
    flatten,
    get,
    lit,
    reverse,
    transform,
)

from slipway.functions.arrays import first_element, coalesce_to_empty
from slipway.functions.logic import is_true


def answers(form: Column, *labels: str, label_field: str = "label") -> Column:
    """Return all values for any of the labels, in form order."""
    return F.filter(form, lambda element: element[label_field].isin(*labels))["value"]


def has_label(form: Column, label: str) -> Column:
    """Return whether the form contains the label, even if it is unanswered."""
    return is_true(array_contains(form["label"], label))


def first_answer(form: Column, *labels: str) -> Column:
    """Return the first value for any of the labels, even if it is null."""
    return first_element(answers(form, *labels))


def last_answer(form: Column, label: str) -> Column:
    """Return the last value for the label, even if it is null."""
    return get(form, _last_index(form, label))["value"]


def get_answer_after(form: Column, index: Column) -> Column:
    """Return the value of the element after the zero-based `index`, regardless of its label."""
    return get(form, index + 1)["value"]


def answer_after_last(form: Column, label: str) -> Column:
    """Return the value of the element after the last occurrence of the label."""
    return get_answer_after(form, _last_index(form, label))


def concat_forms(lines: Column) -> Column:
    """Concatenate the forms of multiple order lines.

    A null separator follows each form so that next-answer lookups never cross into another line.
    """
    return flatten(
        transform(
            lines,
            lambda line: concat(
                coalesce_to_empty(line["customizations"]), array(lit(None))
            ),
        )
    )


def flatten_booking_answers(forms: Column) -> Column:
    """Flatten a booking's forms into one array of `{name, value}` structs, preserving order."""
    return flatten(array_compact(coalesce_to_empty(forms["values"])))


def _last_index(form: Column, label: str) -> Column:
    """Return the zero-based index of the label's last occurrence, or the array size if it is absent."""
    position_from_end = array_position(reverse(form["label"]), label)
    return array_size(form) - position_from_end.cast("int")
