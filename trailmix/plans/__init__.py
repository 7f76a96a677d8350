"""Named jobs: each takes a SparkSession and a folder of input tables and
returns its report as a DataFrame. Jobs that must also write output write it
under the session's shared work folder (see ``trailmix.session``)."""
