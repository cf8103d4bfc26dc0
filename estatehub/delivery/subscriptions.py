"""Per-subscription configuration for mapping messages to HTTP requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CustomFieldMapping:
    """Mapping for a destination's custom fields, which are identified by display name.

    `container` is the message field that holds their current state, and `sources` maps each
    display name to the message field that provides its new value.
    """

    container: str
    sources: Mapping[str, str]


@dataclass(frozen=True)
class Subscription:
    """Configuration for one queue and its destination.

    Message field names are matched exactly first, then case-insensitively.

    Attributes:
        name: The value of ``subscription`` in the queue.
        path: The request path, relative to the sender's base URL.
        method: The HTTP method.
        key_field: The field that identifies the message's entity.
        id_field: A required field that is removed from the body and appended to the path.
        nested: Objects to build from flat fields, as ``{object: {property: field}}``.
        named_fields: Custom fields to patch.
        strip_nulls: Whether to omit null properties so they do not overwrite existing values.
        wrap_in: An envelope property to wrap the whole body in.
        suppress_unchanged: Whether to skip a body identical to the last one sent for its key.
        enabled: False to acknowledge messages without sending them.
    """

    name: str
    path: str
    method: str = "POST"
    key_field: str | None = None
    id_field: str | None = None
    nested: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    named_fields: CustomFieldMapping | None = None
    strip_nulls: bool = False
    wrap_in: str | None = None
    suppress_unchanged: bool = False
    enabled: bool = True

    @property
    def consumed_fields(self) -> list[str]:
        """The message fields that formatting moves to the path, nested objects or custom fields."""
        names = [self.id_field] if self.id_field else []
        names += [
            source for sources in self.nested.values() for source in sources.values()
        ]
        if self.named_fields:
            names += [self.named_fields.container, *self.named_fields.sources.values()]
        return names

    @property
    def reshapes(self) -> bool:
        return bool(self.consumed_fields or self.strip_nulls or self.wrap_in)


VENDOR_WRITEBACK = Subscription(
    "vendor_writeback",
    "companies",
    method="PATCH",
    key_field="companyId",
    id_field="companyId",
    nested={
        "address": {
            "road": "address_road",
            "zipCode": "address_zipcode",
            "city": "address_city",
        }
    },
    # Display names of the custom vendor fields in the facilities system.
    named_fields=CustomFieldMapping(
        "userDefinedFields",
        {
            "Klassifisering": "klassifisering",
            "Org.nr.": "organisasjonsnummer",
            "Lokasjon": "lokasjon",
            "Vurderingskommentar": "evalueringskommentar",
        },
    ),
    strip_nulls=True,
    wrap_in="data",
)
SUBSCRIPTIONS = (
    VENDOR_WRITEBACK,
    Subscription(
        "customer_rent", "rent", key_field="kundenummer", suppress_unchanged=True
    ),
    Subscription("credit", "credit", key_field="ContactId", suppress_unchanged=True),
    Subscription("customer", "tenants", key_field="Id"),
    Subscription("lease", "leases", enabled=False),
)


def get_subscription_setting(
    subscriptions: Sequence[Subscription], name: str, default: Column | None = None
) -> Column:
    """Look up attribute `name` for each row's ``subscription``, falling back to `default`."""
    cases = (
        F.when(F.col("subscription") == sub.name, getattr(sub, name))
        for sub in subscriptions
    )
    return F.coalesce(*cases, F.lit(default))
