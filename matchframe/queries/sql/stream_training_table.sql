-- uses: build_training_table
SELECT * FROM build_training_table
