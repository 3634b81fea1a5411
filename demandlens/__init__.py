"""demandlens: demand, customer-value and menu analytics for restaurant chains on Spark.

The package turns raw till, CRM and operations feeds into daily and monthly demand
series, forecasting features, model comparisons, customer lifetime-value models and
menu reports. Every public function takes and returns Spark DataFrames (or Columns),
so the same call serves one outlet or many thousands.

Sub-packages:

* ``sources``   - table schemas, readers, bill cleaning, file round trips and storage.
* ``functions`` - Column expressions: calendars, parsing, hashing, rounding, labels.
* ``operators`` - DataFrame operators: spines, calendars, windows, roll-ups, profiles,
  encoders, evaluation, MLlib models and the data-parallel network.
* ``plans``     - end-to-end jobs that read a folder of tables and return results.
* ``streaming`` - Structured Streaming versions of the demand roll-ups.
"""

__version__ = "0.1.0"
