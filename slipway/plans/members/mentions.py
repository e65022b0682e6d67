"""Extract person mentions: buyers, people named on order forms, bookers and sailors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    isnull,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from slipway.catalog import DEFAULT_CATALOG, Catalog, FormLabel
from slipway.functions.arrays import select_struct_fields, coalesce_to_empty
from slipway.functions.forms import answers, flatten_booking_answers
from slipway.functions.logic import first_matching_case
from slipway.functions.text import (
    full_name,
    normalised,
    is_one_edit_apart,
    plain_letters,
    strip_space,
)
from slipway.operators.prefilter import prefilter
from slipway.plans.current import get_current_appointments, get_current_orders
from slipway.plans.shop.flat_orders import flat_billing_address, with_parsed_form
from slipway.sinks.scratch import materialize, materialize_with_metric

_SAILOR_QUESTION = "Sailor Name"
_CHILD_LABEL_PREFIX = "Child Family Member"
_EMAIL_LABELS = (FormLabel.PRIMARY_EMAIL, FormLabel.SECONDARY_EMAIL, FormLabel.EMAIL)
_PHONE_LABELS = (FormLabel.HOME_PHONE, FormLabel.CELL_PHONE, FormLabel.PHONE)
_BILLING_FIELDS = ("first_name", "last_name", "address1", "postal_code", "phone")


def extract_person_mentions(
    order_docs: DataFrame,
    order_lines: DataFrame,
    appointments: DataFrame,
    catalog: Catalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Return one row per person mention in current records and in lines found only in the flat table.

    Each row contains a `mention_id`; the record's `source`, `record_id`, timestamp (`seen_at`) and
    sorted `contacts`; the person's `role`, `name` and normalised `spelling` for matching; and
    `lookalikes`, the other names on the same form at edit distance 1.

    A shared contact listed in the catalog is not a match key on its own. If a record has no other
    contact, it is combined with a second attribute: the postal code or the other people on the form.
    """
    billing_columns = ("created_on", "customer_email", "billing_address")
    orders = materialize(
        get_current_orders(
            _prune_to_contact_fields(order_docs), *billing_columns, "lines"
        )
    )
    nested_forms = orders.select("*", posexplode("lines").alias("at", "line")).select(
        *_provenance_columns("order", "order_id", col("at") + 1),
        *billing_columns,
        "line.form",
    )
    flat_forms = (
        with_parsed_form(_find_orphan_lines(orders, order_lines))
        .withColumn("billing_address", _billing_contact_struct(flat_billing_address()))
        .select(*_provenance_columns("line", "id", lit(1)), *billing_columns, "form")
    )
    return (
        _extract_buyer_mentions(
            orders.select(
                *_provenance_columns("order", "order_id", lit(0)), *billing_columns
            ),
            catalog,
        )
        .unionByName(
            _extract_form_mentions(nested_forms.unionByName(flat_forms), catalog)
        )
        .unionByName(_extract_appointment_mentions(appointments, catalog))
    )


def _prune_to_contact_fields(order_docs: DataFrame) -> DataFrame:
    """Prune `billing_address` and add `lines`, nulling unused form answers to preserve positions."""

    def null_if_unused(element: Column) -> Column:
        label = element["label"]
        return when(
            _role_from_label(label).isNotNull()
            | label.isin(*_EMAIL_LABELS, *_PHONE_LABELS),
            element,
        )

    lines = transform(
        select_struct_fields(col("line_items"), "id", "customizations"),
        lambda line: struct(
            line["id"].alias("id"),
            transform(line["customizations"], null_if_unused).alias("form"),
        ),
    )
    return order_docs.withColumns(
        {
            "billing_address": _billing_contact_struct(col("billing_address")),
            "lines": lines,
        }
    )


def _billing_contact_struct(address: Column) -> Column:
    return struct(*(address[name].alias(name) for name in _BILLING_FIELDS))


def _find_orphan_lines(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return flat lines whose ID is in no order. IDs are compared first to avoid shuffling other lines' forms."""
    nested_ids = orders.select(explode("lines.id").alias("id")).distinct().hint("merge")
    orphan_ids, orphan_count = materialize_with_metric(
        order_lines.select("id").distinct().join(nested_ids, "id", "left_anti")
    )
    orphan_lines = prefilter(order_lines, orphan_ids, ["id"], orphan_count).join(
        orphan_ids, "id", "left_semi"
    )
    return orphan_lines.unionByName(order_lines.filter(isnull("id")))


def _extract_buyer_mentions(orders: DataFrame, catalog: Catalog) -> DataFrame:
    address = col("billing_address")
    buyer = _person_struct(
        lit("buyer"), full_name(address["first_name"], address["last_name"])
    )
    contacts = _normalise_contacts(
        catalog, array("customer_email"), array(address["phone"]), address
    )
    return _explode_mentions(orders, "created_on", array(buyer), contacts)


def _extract_form_mentions(forms: DataFrame, catalog: Catalog) -> DataFrame:
    form = col("form")
    address = col("billing_address")
    people = transform(
        form,
        lambda element: _person_struct(
            _role_from_label(element["label"]), element["value"]
        ),
    )
    emails = array_append(
        coalesce_to_empty(answers(form, *_EMAIL_LABELS)), col("customer_email")
    )
    phones = array_append(
        coalesce_to_empty(answers(form, *_PHONE_LABELS)), address["phone"]
    )
    return _explode_mentions(
        forms,
        "created_on",
        people,
        _normalise_contacts(catalog, emails, phones, address),
    )


def _extract_appointment_mentions(
    appointments: DataFrame, catalog: Catalog
) -> DataFrame:
    booker = _person_struct(
        lit("booker"), full_name(col("first_name"), col("last_name"))
    )
    sailor_names = answers(
        flatten_booking_answers(col("forms")), _SAILOR_QUESTION, label_field="name"
    )
    sailors = transform(sailor_names, lambda name: _person_struct(lit("sailor"), name))
    people = concat(array(booker), sailors).alias("people")
    bookings = get_current_appointments(appointments, "email", "phone", people)
    bookings_with_provenance = bookings.select(
        *_provenance_columns("booking", "id", lit(0)), "*"
    )
    contacts = _normalise_contacts(catalog, array("email"), array("phone"))
    return _explode_mentions(
        bookings_with_provenance, "saved_at", col("people"), contacts
    )


def _provenance_columns(source: str, id_column: str, line_no: Column) -> list[Column]:
    return [
        lit(source).alias("source"),
        col(id_column).alias("record_id"),
        line_no.alias("line_no"),
    ]


def _role_from_label(label: Column) -> Column:
    return first_matching_case(
        {
            "primary": label.isin(*FormLabel.PRIMARY_NAMES),
            "secondary": label == FormLabel.SECONDARY_NAME,
            "child": label.startswith(_CHILD_LABEL_PREFIX),
            "boat_owner": label == FormLabel.NAME,
        }
    )


def _person_struct(role: Column, name: Column) -> Column:
    """Build a struct of role, name and normalised `spelling`; null without a role or a name containing a letter."""
    normalised_name = plain_letters(name)
    person = struct(
        role.alias("role"),
        strip_space(name).alias("name"),
        normalised_name.alias("spelling"),
    )
    return when(role.isNotNull() & name.rlike(r"\p{L}"), person)


def _normalise_contacts(
    catalog: Catalog, emails: Column, phones: Column, address: Column | None = None
) -> Column:
    """Build a struct of a record's normalised `own` and `shared` contacts and its `postal_code`."""
    calling_code_pattern = (
        rf"\A\D*(?:\+{catalog.calling_code}|{catalog.calling_code}\D)"
    )

    def normalise_phone(phone: Column) -> Column:
        return nullif(regexp_replace(phone, rf"{calling_code_pattern}|\D", ""), lit(""))

    contact_arrays = [
        transform(F.filter(emails, lambda email: email.contains("@")), normalised),
        transform(phones, normalise_phone),
    ]
    postal_code = lit(None).cast("string")
    if address is not None:
        street = nullif(normalised(address["address1"]), lit(""))
        postal_code = nullif(address["postal_code"], lit(""))
        contact_arrays.append(array(concat(street, lit(", "), address["postal_code"])))
    all_contacts = array_compact(concat(*contact_arrays))
    shared_contacts = lit(list(catalog.shared_contacts))
    return struct(
        array_except(all_contacts, shared_contacts).alias("own"),
        array_intersect(all_contacts, shared_contacts).alias("shared"),
        postal_code.alias("postal_code"),
    )


def _contact_match_keys() -> Column:
    """Return the record's own contacts, falling back to each shared contact paired with each secondary attribute."""
    other_names = sort_array(
        array_remove(array_distinct("people.spelling"), col("person.spelling"))
    )
    attributes = array_compact(
        array("contacts.postal_code", nullif(array_join(other_names, ", "), lit("")))
    )
    composite_keys = transform(
        "contacts.shared",
        lambda contact: transform(
            attributes, lambda attribute: concat_ws(" with ", contact, attribute)
        ),
    )
    own_contacts = col("contacts.own")
    return sort_array(
        when(size(own_contacts) > 0, own_contacts).otherwise(flatten(composite_keys))
    )


def _explode_mentions(
    records: DataFrame, timestamp_column: str, people: Column, contacts: Column
) -> DataFrame:
    similar_names = F.filter(
        "people.spelling",
        lambda other: is_one_edit_apart(other, col("person.spelling")),
    )
    return (
        records.withColumns({"people": people, "contacts": contacts})
        .select("*", posexplode_outer("people").alias("at", "person"))
        .filter(col("person").isNotNull())
        .select(
            concat_ws("/", "source", "record_id", "line_no", col("at") + 1).alias(
                "mention_id"
            ),
            "source",
            "record_id",
            col(timestamp_column).alias("seen_at"),
            "person.*",
            _contact_match_keys().alias("contacts"),
            similar_names.alias("lookalikes"),
        )
    )
