"""Column roles for the contact tables: key, target and features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from tallywatch.errors import InvalidInputError

# Contact feature columns and their Spark SQL types, in schema order.
CONTACT_FEATURES = {
    "age": "int",
    "job": "string",
    "marital": "string",
    "education": "string",
    "credit_default": "string",
    "balance": "bigint",
    "housing": "string",
    "loan": "string",
    "contact": "string",
    "contact_day": "int",
    "contact_month": "string",
    "duration": "int",
    "campaign": "int",
    "pdays": "int",
    "previous": "int",
    "poutcome": "string",
}


@dataclass(frozen=True)
class Roles:
    """The key, target and feature columns of a table.

    ``features`` maps each feature to its Spark SQL type. Those not listed in ``numerical`` are
    categorical, regardless of type. ``flags`` are the yes/no columns used to derive ``many_no``.
    """

    key: str = "id"
    target: str = "y"
    features: Mapping[str, str] = field(default_factory=CONTACT_FEATURES.copy)
    numerical: tuple[str, ...] = (
        "age",
        "balance",
        "duration",
        "campaign",
        "pdays",
        "previous",
    )
    flags: tuple[str, ...] = ("credit_default", "housing", "loan")

    def __post_init__(self) -> None:
        if unknown_cols := [
            name for name in self.numerical if name not in self.features
        ]:
            raise InvalidInputError(
                f"numerical columns must be features: {', '.join(unknown_cols)}"
            )
        if len(self.flags) != 3:
            raise InvalidInputError(
                f"many_no is made from three flags, not {len(self.flags)}"
            )

    @property
    def categorical(self) -> tuple[str, ...]:
        """The features that are not numerical."""
        return tuple(name for name in self.features if name not in self.numerical)

    @property
    def text(self) -> tuple[str, ...]:
        """The categorical features of string type."""
        return tuple(
            name for name in self.categorical if self.features[name] == "string"
        )

    @property
    def record(self) -> tuple[str, ...]:
        """The monitored columns: all features and the target."""
        return (*self.features, self.target)

    @property
    def types(self) -> dict[str, str]:
        """The declared type of the key, each feature and the target, in schema order."""
        return {self.key: "bigint", **self.features, self.target: "int"}

    @property
    def by_column(self) -> dict[str, str]:
        """Each column's role: ``key``, ``numerical``, ``categorical`` or ``target``."""
        feature_roles = {
            name: "numerical" if name in self.numerical else "categorical"
            for name in self.features
        }
        return {self.key: "key", **feature_roles, self.target: "target"}

    def fitted_to(self, schema: StructType) -> Roles:
        """Resolve the column roles against a table's schema.

        Configured features keep their role and missing ones are dropped. Extra numeric columns
        become numerical features, string and boolean ones categorical; other types are ignored.
        """
        features, numerical = {}, []
        for column in schema:
            is_supported = isinstance(
                column.dataType, (NumericType, StringType, BooleanType)
            )
            if not is_supported or column.name in (self.key, self.target):
                continue
            features[column.name] = column.dataType.simpleString()
            if (
                isinstance(column.dataType, NumericType)
                and column.name not in self.categorical
            ):
                numerical.append(column.name)
        return replace(self, features=features, numerical=tuple(numerical))
