{hotspots}
