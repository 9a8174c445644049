"""uptake: suggestion-adoption analytics as Spark jobs.

Raw suggestion extracts become a clean fact table (one row per suggestion,
latest version, actionable types only, funnel flags); on it the library
computes adoption KPIs for any cut, funnels, dismissal Paretos, reach and
coverage, anomaly flags, report tables and per-market summary inputs. See
``uptake.jobs`` for the named jobs and ``uptake.config`` for the rules.
"""
