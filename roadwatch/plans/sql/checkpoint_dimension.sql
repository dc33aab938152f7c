SELECT card, lon, lat FROM ({checkpoint_dimension_load})
