"""CRM entity definitions, field mappings and validation rules."""

from dataclasses import dataclass

from tallybook.sources.tables import (
    CRM_ACCOUNTS,
    CRM_INVOICES,
    CRM_USAGE_SUMMARIES,
    Table,
)


@dataclass(frozen=True, eq=False)
class Entity:
    """A CRM entity type. ``fields`` maps CRM field names, in upload order, to column names."""

    name: str
    table: Table
    fields: dict[str, str]

    @property
    def external_id_field(self) -> str:
        return next(
            name for name, column in self.fields.items() if column == "external_id"
        )

    @property
    def has_parent(self) -> bool:
        return "parent_customer" in self.fields.values()


# CRM objects and field names. A dotted name looks up the parent by its external ID.
ACCOUNT = Entity(
    "Account",
    CRM_ACCOUNTS,
    {"Billing_Customer_Id__c": "external_id", "Name": "account_name"},
)
USAGE_SUMMARY = Entity(
    "Usage_Summary__c",
    CRM_USAGE_SUMMARIES,
    {
        "External_Key__c": "external_id",
        "Account__r.Billing_Customer_Id__c": "parent_customer",
        "Meter__c": "meter",
        "Period__c": "usage_period",
        "Quantity__c": "quantity",
    },
)
INVOICE = Entity(
    "Invoice__c",
    CRM_INVOICES,
    {
        "Invoice_Ext_Id__c": "external_id",
        "Account__r.Billing_Customer_Id__c": "parent_customer",
        "Period__c": "billing_period",
        "Total__c": "total",
        "Status__c": "status",
    },
)
# Parents come before their children.
ENTITIES = (ACCOUNT, USAGE_SUMMARY, INVOICE)

# Validation rules per CRM field: (error code, regex that valid values must match).
FIELD_RULES = {
    "Billing_Customer_Id__c": ("too_long", ".{0,64}"),
    "External_Key__c": ("too_long", ".{0,255}"),
    "Invoice_Ext_Id__c": ("too_long", ".{0,100}"),
    "Meter__c": ("too_long", ".{0,64}"),
    "Period__c": ("too_long", ".{0,7}"),
    "Quantity__c": ("out_of_range", r"-?[0-9]{1,12}\.[0-9]+"),
    "Total__c": ("out_of_range", r"-?[0-9]{1,14}\.[0-9]+"),
    "Status__c": ("not_allowed", "Draft|Finalized|Void"),
}
