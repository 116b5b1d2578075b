"""staylake: monthly short-term rental marts on Spark.

Raw monthly listing deliveries and area/census lookups are typed into staging
tables, shaped into a star schema and published as monthly marts by
neighbourhood, property type and host area. Every step is a plain
``DataFrame -> DataFrame`` function, so Catalyst plans the whole chain and the
same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
