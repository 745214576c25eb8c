"""Composed jobs: incremental and full listing loads, the warehouse build, the registry
refresh, and the per-query entry points over a folder of tables."""
