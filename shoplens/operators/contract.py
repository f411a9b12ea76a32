"""The declarative data contract of the raw tables.

Each table lists its columns in order with a target type and row rules; the
quality gate and the audits both read it. Rules: `required` (not null after
cleaning), `allow_zero` / `allow_negative`, a `domain` of allowed text values,
and a regular-expression `pattern` that must match the whole value. `key` is
the primary key; `tolerance_pct` is the share of rejected rows a table may
have before its load fails.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Brazilian state codes (the 26 states and the Federal District).
BRAZILIAN_STATES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)

# E-mail shape: letters of any script, digits and ._%+- before the '@', a
# domain with at least one dot, and a top-level part of two or more letters.
EMAIL_PATTERN = r"^[\p{L}0-9._%+-]+@[\p{L}0-9.-]+\.[\p{L}]{2,}$"

LONG, DOUBLE, STRING, DATE, TIMESTAMP, BOOLEAN = "long", "double", "string", "date", "timestamp", "boolean"


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    required: bool = False
    allow_blank: bool = True
    allow_zero: bool = True
    allow_negative: bool = True
    domain: tuple[str, ...] | None = None
    pattern: str | None = None
    unique: bool = False
    references: tuple[str, str] | None = None  # (parent table, parent column)


@dataclass(frozen=True)
class TableContract:
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    tolerance_pct: float = 0.0
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)


def _pos(name: str, type_: str = LONG, required: bool = True, **kw) -> Field:
    """A column that must be strictly positive."""
    return Field(name, type_, required=required, allow_zero=False, allow_negative=False, **kw)


CATEGORIES = TableContract("categories", (
    _pos("category_id", unique=True),
    Field("name", STRING, required=True, unique=True),
    Field("description", STRING, required=True, unique=True),
), key=("category_id",))

SUB_CATEGORIES = TableContract("sub_categories", (
    _pos("sub_category_id", required=False, unique=True),
    _pos("category_id", references=("categories", "category_id")),
    Field("name", STRING, required=True, unique=True),
), key=("sub_category_id",))

PRODUCTS = TableContract("products", (
    _pos("product_id"),
    Field("name", STRING, required=True, unique=True),
    Field("sku", STRING),
    _pos("sub_category_id", references=("sub_categories", "sub_category_id")),
    Field("brand", STRING),
    _pos("cost", DOUBLE),
    _pos("markup", DOUBLE),
), key=("product_id",))

CUSTOMERS = TableContract("customers", (
    Field("customer_id", LONG, required=True, unique=True),
    Field("first_name", STRING, required=True),
    Field("last_name", STRING),
    Field("email", STRING, required=True, pattern=EMAIL_PATTERN),
    Field("gender", STRING, required=True),
    Field("birth_date", DATE, required=True),
    Field("city", STRING, required=True),
    Field("state", STRING, required=True, domain=BRAZILIAN_STATES),
    Field("signup_date", DATE, required=True),
), key=("customer_id",))

SHOP_ORDERS = TableContract("shop_orders", (
    _pos("order_id"),
    _pos("customer_id", references=("customers", "customer_id")),
    Field("order_date", TIMESTAMP, required=True),
    Field("shipped_date", TIMESTAMP),
    Field("delivery_date", TIMESTAMP),
    Field("order_status", STRING, required=True),
    Field("payment_method", STRING),
    Field("transaction_id", STRING),
    Field("action_code", STRING, required=True),
    Field("free_shipping", LONG, required=True, allow_negative=False),
    Field("shipping_cost", DOUBLE),
    Field("discount", DOUBLE, required=True, allow_negative=False),
    _pos("net_amount", DOUBLE),
    _pos("gross_amount", DOUBLE),
), key=("order_id",))

ORDER_ITEMS = TableContract("order_items", (
    _pos("order_item_id"),
    _pos("order_id", references=("shop_orders", "order_id")),
    _pos("product_id", required=False, references=("products", "product_id")),
    _pos("quantity"),
    _pos("unit_cost", DOUBLE),
    _pos("item_value", DOUBLE),
    _pos("price", DOUBLE),
), key=("order_item_id",))

MKT_CAMPAIGNS = TableContract("mkt_campaigns", (
    _pos("campaign_id"),
    Field("name", STRING, required=True, unique=True),
    Field("code", STRING, required=True),
    Field("description", STRING, required=True),
    Field("start_date", DATE),
    Field("end_date", DATE),
    Field("budget", DOUBLE),
), key=("campaign_id",))

MKT_ACTIONS = TableContract("mkt_actions", (
    _pos("action_id"),
    _pos("campaign_id", references=("mkt_campaigns", "campaign_id")),
    Field("action_code", STRING, required=True),
    Field("objective", STRING, required=True),
    Field("source", STRING),
    Field("medium", STRING),
    Field("start_date", DATE),
    Field("end_date", DATE),
    Field("budget", DOUBLE),
), key=("action_id",), tolerance_pct=2.0)

MKT_SPEND = TableContract("mkt_spend", (
    Field("date", DATE, required=True),
    _pos("action_id", references=("mkt_actions", "action_id")),
    Field("spend_amount", DOUBLE, required=True, allow_negative=False),
    Field("clicks", LONG),
    Field("impressions", LONG),
), key=("date", "action_id"), tolerance_pct=2.0)

GA_EVENTS = TableContract("ga_events", (
    Field("event_name", STRING),
    Field("event_date", DATE, required=True),
    Field("event_timestamp", LONG),
    Field("user_id", LONG),
    Field("user_pseudo_id", STRING),
    Field("region", STRING),
    Field("ga_session_id", STRING),
    Field("product_id", STRING),
    Field("page_location", STRING),
    Field("source", STRING),
    Field("medium", STRING),
    Field("campaign", STRING),
    Field("campaign_id", LONG, allow_zero=False, allow_negative=False),
    Field("transaction_id", STRING),
), key=(), tolerance_pct=5.0)

# In load order: parents before children.
CONTRACT: dict[str, TableContract] = {c.name: c for c in (
    CATEGORIES, SUB_CATEGORIES, PRODUCTS, CUSTOMERS, SHOP_ORDERS, ORDER_ITEMS,
    MKT_CAMPAIGNS, MKT_ACTIONS, MKT_SPEND, GA_EVENTS,
)}


def domain_values(f: Field) -> tuple[str, ...] | None:
    """A field's allowed values; a domain given as comma-separated text is
    split into its values."""
    if f.domain is None or not isinstance(f.domain, str):
        return f.domain
    return tuple(v.strip() for v in f.domain.split(",") if v.strip())


# Keys of a contract file (JSON): per table `tabela` (name),
# `tolerancia_erros_percentual` (tolerance, percent) and `campos` (fields);
# per field `nome` (name), `tipo` (type), `requerido` (required),
# `aceita_branco` (blank allowed), `unico` (unique), `pk` (primary key part),
# `fk`, `fk_table`, `fk_field` (foreign key), `aceita_zero`, `aceita_negativo`
# (zero / negative allowed), `lista_validacao` (allowed values), `regex`
# (pattern) and `formato` (format, unused).
TABLE_KEYS = {"tabela", "tolerancia_erros_percentual", "campos"}
FIELD_KEYS = {"nome", "tipo", "requerido", "aceita_branco", "unico", "pk", "fk", "fk_table",
              "fk_field", "aceita_zero", "aceita_negativo", "lista_validacao", "regex", "formato"}
# Contract type names and the types they clean to; any other name is text.
TYPE_NAMES = {"INTEGER": LONG, "FLOAT": DOUBLE, "DATE": DATE, "DATETIME": TIMESTAMP, "VARCHAR": STRING,
              "BOOLEAN": BOOLEAN}


def contract_from_json(doc: dict) -> dict[str, TableContract]:
    """Contracts from a contract file's parsed JSON (`{"esquema": [...]}`).

    A key outside the known set is an error, so a misspelt rule cannot be
    silently ignored. The `aceita_*` flags switch a rule on only when they
    are explicitly false.
    """
    out = {}
    for table in doc["esquema"]:
        unknown = set(table) - TABLE_KEYS
        if unknown:
            raise ValueError(f"unknown table keys in {table.get('tabela')!r}: {sorted(unknown)}")
        fields, key = [], []
        for c in table["campos"]:
            unknown = set(c) - FIELD_KEYS
            if unknown:
                raise ValueError(f"unknown field keys in {table['tabela']}.{c.get('nome')}: {sorted(unknown)}")
            ref = (c["fk_table"], c["fk_field"]) if c.get("fk") and c.get("fk_table") else None
            domain = c.get("lista_validacao")
            fields.append(Field(
                c["nome"], TYPE_NAMES.get(str(c.get("tipo", "")).upper(), STRING),
                required=c.get("requerido") is True,
                allow_blank=c.get("aceita_branco") is not False,
                allow_zero=c.get("aceita_zero") is not False,
                allow_negative=c.get("aceita_negativo") is not False,
                domain=tuple(domain) if isinstance(domain, list) else domain,
                pattern=c.get("regex") or None,
                unique=c.get("unico") is True,
                references=ref))
            if c.get("pk") is True:
                key.append(c["nome"])
        out[table["tabela"]] = TableContract(
            table["tabela"], tuple(fields), key=tuple(key),
            tolerance_pct=float(table.get("tolerancia_erros_percentual") or 0.0))
    return out


def read_contract_file(spark: SparkSession, path: str) -> dict[str, TableContract]:
    """The contracts of a JSON file in any storage that Spark reads."""
    return contract_from_json(json.loads(spark.read.text(path, wholetext=True).first().value))
