-- uses: property_type_variety, land_use_names
SELECT (row_number() OVER (ORDER BY avg_types_per_property DESC, land_use, building_class))::INT AS place,
       land_use, land_use_name, building_class, properties, avg_types_per_property, avg_agencies_per_property,
       distinct_complaint_types
FROM property_type_variety LEFT JOIN land_use_names USING (land_use) WHERE enough_properties QUALIFY place <= 15
