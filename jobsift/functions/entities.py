"""Column expressions for the ``entities`` and ``error`` columns of an entity service reply."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_element_at, when

from jobsift.functions.text import null_to_empty

ORGANIZATION = "ORGANIZATION"
LOCATION = "LOCATION"
ENTITY_TYPES = (ORGANIZATION, LOCATION, "PERSON", "EVENT", "OTHER")


def last_entity_name(entities: Column | str, entity_type: str) -> Column:
    """Return the name of the last entity of exactly this type, or ``''`` if missing or unnamed."""
    matches = F.filter(entities, lambda entity: entity["type"] == entity_type)
    return null_to_empty(try_element_at(matches, lit(-1))["name"])


def reply_entity_name(entity_type: str) -> Column:
    """Return a reply's ``last_entity_name``, or ``''`` if it failed, even if it has entities."""
    return when(
        col("error").isNull(), last_entity_name("entities", entity_type)
    ).otherwise("")
