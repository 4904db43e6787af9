"""Jobs: each public function takes ``(spark, data_dir)``, reads the folder's tables
and returns the job's result as a DataFrame, writing the tables the job owns
under the session's checkpoint directory."""
