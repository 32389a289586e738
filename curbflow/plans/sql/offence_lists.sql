WITH scored AS ({scored})
SELECT violation_id, violation_types, offence_codes, len(violation_types)::INTEGER AS violation_richness FROM scored
