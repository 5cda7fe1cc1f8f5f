"""orderlens: sales analytics over order-line tables, written on Spark's DataFrame API.

Subpackages:
  sources    -- reading the order tables, the CSV extracts and the live feed; stored tables
  functions  -- reusable column expressions (money sums, ratios, day and month keys, name keys)
  operators  -- DataFrame -> DataFrame reports: rollups, profiles, customer value, indices
  plans      -- multi-step jobs that read, compute and write (build, catch up, rebuild, EDA job)
  streaming  -- Structured Streaming jobs over the order-line feed
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
