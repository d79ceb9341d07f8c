"""The jobs: each public function takes a SparkSession and a data folder (plus
optional parameters) and returns the result DataFrame."""
