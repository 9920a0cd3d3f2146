"""Role-based dynamic masking of personal data.

Masks are applied to a DataFrame at read time and never change stored values. They are a
transformation, not access control: anyone who can read the files can read the unmasked values.
"""

import json
from collections.abc import Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, lower, when
from pyspark.sql.types import StringType, StructType

from spokehouse.functions.columns import exactly


@dataclass(frozen=True)
class MaskingPolicy:
    """Replaces string values, including nulls, with ``mask`` for roles not in ``allowed_roles``.

    Only the active role is checked, by exact match; inherited roles are ignored.
    """

    allowed_roles: tuple[str, ...]
    mask: str = "****"

    def allows(self, role: str) -> bool:
        """Return whether the role may see unmasked values."""
        return role in self.allowed_roles

    def apply(self, value: Column, role: Column) -> Column:
        """Mask ``value`` unless ``role`` is allowed. For a literal role, masked columns are pruned."""
        return when(role.isin(*self.allowed_roles), value).otherwise(self.mask)


# The masking policy for personal data, and the tag that marks columns containing it.
PERSONAL_DATA = MaskingPolicy(("ANALYST", "SYSADMIN", "SECURITYADMIN", "ACCOUNTADMIN"))
PERSONAL_DATA_TAG = "security_level"


class TableMasks:
    """Masking policies for one table's columns, assigned directly or through tags.

    Column and tag names are case-insensitive. A column-level policy overrides the column's tag
    policies. Policies apply only to string columns, so tags on other columns have no effect.

    ``shared_policies`` holds the tag policies common to all tables. They apply in addition to this
    table's own policies, but are not serialized with its rules.
    """

    def __init__(
        self,
        schema: StructType,
        shared_policies: Mapping[str, MaskingPolicy] | None = None,
    ):
        self._shared_policies = dict(shared_policies or {})
        self._text_columns = {
            f.name.lower() for f in schema if isinstance(f.dataType, StringType)
        }
        self._column_policies: dict[str, MaskingPolicy] = {}
        self._tag_policies: dict[str, MaskingPolicy] = {}
        self._tags: set[tuple[str, str]] = set()

    @classmethod
    def from_json(
        cls,
        schema: StructType,
        rules_json: str,
        shared_policies: Mapping[str, MaskingPolicy] | None = None,
    ) -> "TableMasks":
        """Deserialize masking rules written by ``to_json``."""
        masks = cls(schema, shared_policies)
        rules = json.loads(rules_json)
        for column, (roles, mask) in rules["column_policies"].items():
            masks.set_policy(column, MaskingPolicy(tuple(roles), mask))
        for tag, (roles, mask) in rules["tag_policies"].items():
            masks.set_tag_policy(tag, MaskingPolicy(tuple(roles), mask))
        for column, tag in rules["tags"]:
            masks.set_tag(column, tag)
        return masks

    def to_json(self) -> str:
        """Serialize this table's masking rules to JSON."""
        rules = {
            "column_policies": self._column_policies,
            "tag_policies": self._tag_policies,
            "tags": sorted(self._tags),
        }
        return json.dumps(rules, default=astuple)

    def set_policy(self, column: str, policy: MaskingPolicy) -> None:
        """Set the masking policy for a string column."""
        if column.lower() not in self._text_columns:
            raise ValueError(f"There is no text column named {column}")
        self._column_policies[column.lower()] = policy

    def unset_policy(self, column: str) -> None:
        """Remove the column-level policy, if any."""
        self._column_policies.pop(column.lower(), None)

    def set_tag_policy(self, tag: str, policy: MaskingPolicy) -> None:
        """Set the policy for this table's columns with the tag, including those tagged later."""
        self._tag_policies[tag.lower()] = policy

    def unset_tag_policy(self, tag: str) -> None:
        """Remove this table's policy for the tag, leaving columns tagged."""
        self._tag_policies.pop(tag.lower(), None)

    def set_tag(self, column: str, tag: str) -> None:
        """Add a tag to a column."""
        self._tags.add((column.lower(), tag.lower()))

    def unset_tag(self, column: str, tag: str) -> None:
        """Remove a tag from a column."""
        self._tags.discard((column.lower(), tag.lower()))

    def import_tag(self, column_tags: DataFrame, table_name: str, tag: str) -> None:
        """Tag the columns that ``column_tags`` lists for the given table and tag.

        Collects at most one name per string column, regardless of the size of ``column_tags``.
        """
        matching_tags = column_tags.filter(
            (lower("table_name") == table_name.lower())
            & (lower("tag_name") == tag.lower())
            & lower("column_name").isin(*self._text_columns)
        )
        for (column,) in (
            matching_tags.select(lower("column_name")).distinct().collect()
        ):
            self.set_tag(column, tag)

    def policies_on(self, column: str) -> list[MaskingPolicy]:
        """Return a column's effective policies. Values are masked unless all of them allow a role."""
        name = column.lower()
        if name in self._column_policies:
            return [self._column_policies[name]]
        if name not in self._text_columns:
            return []
        tag_policies = [*self._shared_policies.items(), *self._tag_policies.items()]
        return [policy for tag, policy in tag_policies if (name, tag) in self._tags]

    def seen_by(self, role: str, df: DataFrame) -> DataFrame:
        """Apply the current masking rules for ``role`` to a batch or streaming DataFrame."""
        return df.select(*(self._seen(name, role).alias(name) for name in df.columns))

    def _seen(self, column: str, role: str) -> Column:
        value = exactly(column)
        for policy in self.policies_on(column):
            value = policy.apply(value, lit(role))
        return value


def build_personal_data_masks(
    schema: StructType, column_tags: DataFrame, table_name: str
) -> TableMasks:
    """Build masks for the table's columns that are tagged as personal data in ``column_tags``."""
    masks = TableMasks(schema)
    masks.set_tag_policy(PERSONAL_DATA_TAG, PERSONAL_DATA)
    masks.import_tag(column_tags, table_name, PERSONAL_DATA_TAG)
    return masks
