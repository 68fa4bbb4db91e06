SELECT internal_patient_id, treating_provider_npi, treating_provider_name, encounter_location_name,
       encounter_location_address.*, make_timestamp(epoch_us(encounter_ts)) AS encounter_ts,
       source_system, treating_provider_specialty
FROM encounters
