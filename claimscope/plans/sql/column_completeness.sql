-- column_completeness: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT 'operators' AS table_name, 'operator_id' AS column_name, count(*) AS total_rows, count(operator_id) AS present, count(*) - count(operator_id) AS missing FROM operators
UNION ALL SELECT 'operators' AS table_name, 'operator_name' AS column_name, count(*) AS total_rows, count(operator_name) AS present, count(*) - count(operator_name) AS missing FROM operators
UNION ALL SELECT 'operators' AS table_name, 'operator_type' AS column_name, count(*) AS total_rows, count(operator_type) AS present, count(*) - count(operator_type) AS missing FROM operators
UNION ALL SELECT 'operators' AS table_name, 'region' AS column_name, count(*) AS total_rows, count(region) AS present, count(*) - count(region) AS missing FROM operators
UNION ALL SELECT 'operators' AS table_name, 'license_number' AS column_name, count(*) AS total_rows, count(license_number) AS present, count(*) - count(license_number) AS missing FROM operators
UNION ALL SELECT 'operators' AS table_name, 'license_status' AS column_name, count(*) AS total_rows, count(license_status) AS present, count(*) - count(license_status) AS missing FROM operators
UNION ALL SELECT 'operators' AS table_name, 'licensed_capacity' AS column_name, count(*) AS total_rows, count(licensed_capacity) AS present, count(*) - count(licensed_capacity) AS missing FROM operators
UNION ALL SELECT 'operators' AS table_name, 'license_start_date' AS column_name, count(*) AS total_rows, count(license_start_date) AS present, count(*) - count(license_start_date) AS missing FROM operators
UNION ALL SELECT 'operators' AS table_name, 'contact_email' AS column_name, count(*) AS total_rows, count(contact_email) AS present, count(*) - count(contact_email) AS missing FROM operators
UNION ALL SELECT 'facilities' AS table_name, 'facility_id' AS column_name, count(*) AS total_rows, count(facility_id) AS present, count(*) - count(facility_id) AS missing FROM facilities
UNION ALL SELECT 'facilities' AS table_name, 'operator_id' AS column_name, count(*) AS total_rows, count(operator_id) AS present, count(*) - count(operator_id) AS missing FROM facilities
UNION ALL SELECT 'facilities' AS table_name, 'facility_name' AS column_name, count(*) AS total_rows, count(facility_name) AS present, count(*) - count(facility_name) AS missing FROM facilities
UNION ALL SELECT 'facilities' AS table_name, 'street_address' AS column_name, count(*) AS total_rows, count(street_address) AS present, count(*) - count(street_address) AS missing FROM facilities
UNION ALL SELECT 'facilities' AS table_name, 'city' AS column_name, count(*) AS total_rows, count(city) AS present, count(*) - count(city) AS missing FROM facilities
UNION ALL SELECT 'facilities' AS table_name, 'postal_code' AS column_name, count(*) AS total_rows, count(postal_code) AS present, count(*) - count(postal_code) AS missing FROM facilities
UNION ALL SELECT 'facilities' AS table_name, 'room_count' AS column_name, count(*) AS total_rows, count(room_count) AS present, count(*) - count(room_count) AS missing FROM facilities
UNION ALL SELECT 'facilities' AS table_name, 'opened_date' AS column_name, count(*) AS total_rows, count(opened_date) AS present, count(*) - count(opened_date) AS missing FROM facilities
UNION ALL SELECT 'enrollment' AS table_name, 'enrollment_id' AS column_name, count(*) AS total_rows, count(enrollment_id) AS present, count(*) - count(enrollment_id) AS missing FROM enrollment
UNION ALL SELECT 'enrollment' AS table_name, 'facility_id' AS column_name, count(*) AS total_rows, count(facility_id) AS present, count(*) - count(facility_id) AS missing FROM enrollment
UNION ALL SELECT 'enrollment' AS table_name, 'enrollment_month' AS column_name, count(*) AS total_rows, count(enrollment_month) AS present, count(*) - count(enrollment_month) AS missing FROM enrollment
UNION ALL SELECT 'enrollment' AS table_name, 'age_band' AS column_name, count(*) AS total_rows, count(age_band) AS present, count(*) - count(age_band) AS missing FROM enrollment
UNION ALL SELECT 'enrollment' AS table_name, 'enrolled_count' AS column_name, count(*) AS total_rows, count(enrolled_count) AS present, count(*) - count(enrolled_count) AS missing FROM enrollment
UNION ALL SELECT 'enrollment' AS table_name, 'subsidized_count' AS column_name, count(*) AS total_rows, count(subsidized_count) AS present, count(*) - count(subsidized_count) AS missing FROM enrollment
UNION ALL SELECT 'enrollment' AS table_name, 'record_created' AS column_name, count(*) AS total_rows, count(record_created) AS present, count(*) - count(record_created) AS missing FROM enrollment
UNION ALL SELECT 'subsidy_claims' AS table_name, 'claim_id' AS column_name, count(*) AS total_rows, count(claim_id) AS present, count(*) - count(claim_id) AS missing FROM subsidy_claims
UNION ALL SELECT 'subsidy_claims' AS table_name, 'facility_id' AS column_name, count(*) AS total_rows, count(facility_id) AS present, count(*) - count(facility_id) AS missing FROM subsidy_claims
UNION ALL SELECT 'subsidy_claims' AS table_name, 'claim_month' AS column_name, count(*) AS total_rows, count(claim_month) AS present, count(*) - count(claim_month) AS missing FROM subsidy_claims
UNION ALL SELECT 'subsidy_claims' AS table_name, 'claimed_children' AS column_name, count(*) AS total_rows, count(claimed_children) AS present, count(*) - count(claimed_children) AS missing FROM subsidy_claims
UNION ALL SELECT 'subsidy_claims' AS table_name, 'claim_amount' AS column_name, count(*) AS total_rows, count(claim_amount) AS present, count(*) - count(claim_amount) AS missing FROM subsidy_claims
UNION ALL SELECT 'subsidy_claims' AS table_name, 'submitted_date' AS column_name, count(*) AS total_rows, count(submitted_date) AS present, count(*) - count(submitted_date) AS missing FROM subsidy_claims
UNION ALL SELECT 'subsidy_claims' AS table_name, 'claim_status' AS column_name, count(*) AS total_rows, count(claim_status) AS present, count(*) - count(claim_status) AS missing FROM subsidy_claims
UNION ALL SELECT 'inspections' AS table_name, 'inspection_id' AS column_name, count(*) AS total_rows, count(inspection_id) AS present, count(*) - count(inspection_id) AS missing FROM inspections
UNION ALL SELECT 'inspections' AS table_name, 'operator_id' AS column_name, count(*) AS total_rows, count(operator_id) AS present, count(*) - count(operator_id) AS missing FROM inspections
UNION ALL SELECT 'inspections' AS table_name, 'inspection_date' AS column_name, count(*) AS total_rows, count(inspection_date) AS present, count(*) - count(inspection_date) AS missing FROM inspections
UNION ALL SELECT 'inspections' AS table_name, 'inspector_id' AS column_name, count(*) AS total_rows, count(inspector_id) AS present, count(*) - count(inspector_id) AS missing FROM inspections
UNION ALL SELECT 'inspections' AS table_name, 'result' AS column_name, count(*) AS total_rows, count(result) AS present, count(*) - count(result) AS missing FROM inspections
UNION ALL SELECT 'inspections' AS table_name, 'finding_summary' AS column_name, count(*) AS total_rows, count(finding_summary) AS present, count(*) - count(finding_summary) AS missing FROM inspections
UNION ALL SELECT 'inspections' AS table_name, 'follow_up_required' AS column_name, count(*) AS total_rows, count(follow_up_required) AS present, count(*) - count(follow_up_required) AS missing FROM inspections
