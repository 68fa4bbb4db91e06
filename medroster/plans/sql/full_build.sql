-- uses: loaded_registry as registry, loaded_encounters as encounters, gold_view
SELECT * FROM gold_view
