"""Master data for healthcare providers and their practice sites, built on Spark.

Two feeds, a provider registry and a patient system, are loaded into bronze tables, mastered into
silver providers, sites and links, and published as gold tables and one denormalized view. The other
packages update, audit and analyse those tables.
"""

__version__ = "0.1.0"
