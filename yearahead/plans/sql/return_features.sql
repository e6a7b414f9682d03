WITH panel AS {{return_panel}}
SELECT * FROM {{panel_features}}
