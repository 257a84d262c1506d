"""A Spark warehouse for booking and payment data from two booking platforms.

The versioned platform keeps one row per version of a reservation with UTC instants; the
snapshot platform keeps one row per ticket in its final state with site-local wall times and
site-scoped ids. This package lands both platforms' extracts, stages and conforms them into
one dimensional model, keeps booking history, converts money at daily exchange rates,
quarantines payments it cannot place, checks the model and answers business questions.

Everything is a DataFrame job: the functions take DataFrames (or a folder of extracts) and
return DataFrames, so Spark plans, partitions and shuffles the work.
"""

from tillhouse.settings import Settings

__all__ = ["Settings"]
