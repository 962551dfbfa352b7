"""Regional datasets: postcodes, rentals, hotels, statistics and boundaries."""
