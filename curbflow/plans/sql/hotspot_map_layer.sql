WITH h AS ({hotspots})
SELECT grid_id, cell_y * 0.001::DOUBLE AS lat, cell_x * 0.001::DOUBLE AS lon, tier, hotspot_score, total_viol FROM h
