-- Unified flat record of every message, for DuckDB.  Reads the CTE
-- "messages" (value plus id columns).  For every field the accepted key
-- spellings are tried in order and the first filled one wins; containers are
-- taken whole; malformed text gives '' everywhere.
parsed AS (
  SELECT m.*,
    coalesce(json_type(CASE WHEN json_valid(m.value) THEN m.value END) = 'OBJECT', false) AS json_ok,
    CASE WHEN json_type(CASE WHEN json_valid(m.value) THEN m.value END) = 'OBJECT' THEN m.value END AS root_obj
  FROM messages m
),
root_fields AS (
  SELECT *,
    coalesce(
      nullif(json_extract_string(root_obj, '$."infotype"'), ''),
      nullif(json_extract_string(root_obj, '$."Infotype"'), ''),
      nullif(json_extract_string(root_obj, '$."infoType"'), ''),
      '') AS log_type,
    coalesce(
      nullif(json_extract_string(root_obj, '$."interfaceNo"'), ''),
      nullif(json_extract_string(root_obj, '$."interfaceId"'), ''),
      nullif(json_extract_string(root_obj, '$."interfaceid"'), ''),
      nullif(json_extract_string(root_obj, '$."interface"'), ''),
      nullif(json_extract_string(root_obj, '$."interfaceno"'), ''),
      nullif(json_extract_string(root_obj, '$."interfaceNO"'), ''),
      nullif(json_extract_string(root_obj, '$."Interface"'), ''),
      '') AS interface_no,
    coalesce(
      nullif(json_extract_string(root_obj, '$."base"'), ''),
      nullif(json_extract_string(root_obj, '$."Base"'), ''),
      '') AS base_text,
    coalesce(
      nullif(json_extract_string(root_obj, '$."operation"'), ''),
      nullif(json_extract_string(root_obj, '$."Operation"'), ''),
      '') AS operation_text,
    coalesce(
      nullif(json_extract_string(root_obj, '$."optional"'), ''),
      nullif(json_extract_string(root_obj, '$."Optional"'), ''),
      '') AS optional_text
  FROM parsed
),
containers AS (
  SELECT *,
    CASE WHEN json_type(CASE WHEN json_valid(base_text) THEN base_text END) = 'OBJECT' THEN base_text END AS base_obj,
    CASE WHEN json_type(CASE WHEN json_valid(operation_text) THEN operation_text END) = 'OBJECT' THEN operation_text END AS operation_obj
  FROM root_fields
),
base_fields AS (
  SELECT *,
    coalesce(
      nullif(json_extract_string(base_obj, '$."userId"'), ''),
      nullif(json_extract_string(base_obj, '$."userid"'), ''),
      '') AS raw_user_id,
    coalesce(
      nullif(json_extract_string(base_obj, '$."userType"'), ''),
      nullif(json_extract_string(base_obj, '$."usertype"'), ''),
      nullif(json_extract_string(base_obj, '$."UserType"'), ''),
      nullif(json_extract_string(base_obj, '$."Usertype"'), ''),
      '') AS user_type,
    coalesce(
      nullif(json_extract_string(base_obj, '$."hostname"'), ''),
      nullif(json_extract_string(base_obj, '$."hostName"'), ''),
      '') AS hostname,
    coalesce(
      nullif(json_extract_string(base_obj, '$."client"'), ''),
      nullif(json_extract_string(base_obj, '$."Client"'), ''),
      '') AS client,
    coalesce(
      nullif(json_extract_string(base_obj, '$."ip"'), ''),
      nullif(json_extract_string(base_obj, '$."Ip"'), ''),
      '') AS ip,
    coalesce(
      nullif(json_extract_string(base_obj, '$."timestamp"'), ''),
      nullif(json_extract_string(base_obj, '$."Timestamp"'), ''),
      '') AS ts_text,
    coalesce(
      nullif(json_extract_string(base_obj, '$."originalcmd"'), ''),
      nullif(json_extract_string(base_obj, '$."originalCMD"'), ''),
      nullif(json_extract_string(base_obj, '$."OriginalCMD"'), ''),
      '') AS command,
    coalesce(
      nullif(json_extract_string(base_obj, '$."originallogid"'), ''),
      nullif(json_extract_string(base_obj, '$."originalLogId"'), ''),
      '') AS log_id
  FROM containers
),
operation_fields AS (
  SELECT *,
    coalesce(
      nullif(json_extract_string(operation_obj, '$."type"'), ''),
      nullif(json_extract_string(operation_obj, '$."Type"'), ''),
      '') AS op_type,
    coalesce(
      nullif(json_extract_string(operation_obj, '$."act"'), ''),
      nullif(json_extract_string(operation_obj, '$."Act"'), ''),
      '') AS act_text,
    coalesce(
      nullif(json_extract_string(operation_obj, '$."abnormal"'), ''),
      nullif(json_extract_string(operation_obj, '$."Abnormal"'), ''),
      '') AS abnormal,
    coalesce(
      nullif(json_extract_string(operation_obj, '$."optional"'), ''),
      nullif(json_extract_string(operation_obj, '$."Optional"'), ''),
      '') AS op_optional_text
  FROM base_fields
),
act_container AS (
  SELECT *, CASE WHEN json_type(CASE WHEN json_valid(act_text) THEN act_text END) = 'OBJECT' THEN act_text END AS act_obj FROM operation_fields
),
act_fields AS (
  SELECT *,
    coalesce(
      nullif(json_extract_string(act_obj, '$."do"'), ''),
      nullif(json_extract_string(act_obj, '$."doType"'), ''),
      nullif(json_extract_string(act_obj, '$."action"'), ''),
      nullif(json_extract_string(act_obj, '$."Do"'), ''),
      nullif(json_extract_string(act_obj, '$."dotype"'), ''),
      nullif(json_extract_string(act_obj, '$."DoType"'), ''),
      nullif(json_extract_string(act_obj, '$."Dotype"'), ''),
      nullif(json_extract_string(act_obj, '$."Action"'), ''),
      '') AS action,
    coalesce(
      nullif(json_extract_string(act_obj, '$."targetRoleIds"'), ''),
      nullif(json_extract_string(act_obj, '$."targetroleids"'), ''),
      '') AS target_role_ids,
    coalesce(
      nullif(json_extract_string(act_obj, '$."targetUserId"'), ''),
      nullif(json_extract_string(act_obj, '$."TargetUserId"'), ''),
      nullif(json_extract_string(act_obj, '$."targetuserId"'), ''),
      nullif(json_extract_string(act_obj, '$."targetuserid"'), ''),
      nullif(json_extract_string(act_obj, '$."TargetuserId"'), ''),
      '') AS target_user_id,
    coalesce(
      nullif(json_extract_string(act_obj, '$."original"'), ''),
      nullif(json_extract_string(act_obj, '$."Original"'), ''),
      '') AS perm_before,
    coalesce(
      nullif(json_extract_string(act_obj, '$."now"'), ''),
      nullif(json_extract_string(act_obj, '$."Now"'), ''),
      '') AS perm_after,
    coalesce(
      nullif(json_extract_string(act_obj, '$."result"'), ''),
      nullif(json_extract_string(act_obj, '$."Result"'), ''),
      '') AS result,
    coalesce(
      nullif(json_extract_string(act_obj, '$."usetime"'), ''),
      nullif(json_extract_string(act_obj, '$."useTime"'), ''),
      '') AS use_time,
    coalesce(
      nullif(json_extract_string(act_obj, '$."affect"'), ''),
      nullif(json_extract_string(act_obj, '$."Affect"'), ''),
      '') AS affect_text
  FROM act_container
),
families AS (
  SELECT *,
    lower(log_type) IN ('loadlog') OR action IN ('login', 'logout', 'authenticate') AS is_login,
    lower(log_type) IN ('authlog', 'hueauthlog') OR action IN ('add', 'del', 'update') AS is_auth,
    lower(log_type) IN ('sensitivelog', 'apilog')
      OR action IN ('insert', 'select', 'update', 'delect', 'delete', 'other', 'export') AS is_access
  FROM act_fields
),
chosen_optional AS (
  SELECT *,
    CASE WHEN is_access AND ltrim(op_optional_text) LIKE '{%' THEN op_optional_text ELSE optional_text END
      AS opt_text
  FROM families
),
optional_container AS (
  SELECT *, CASE WHEN json_type(CASE WHEN json_valid(opt_text) THEN opt_text END) = 'OBJECT' THEN opt_text END AS opt_obj FROM chosen_optional
),
optional_fields AS (
  SELECT *,
    coalesce(
      nullif(json_extract_string(opt_obj, '$."Class"'), ''),
      nullif(json_extract_string(opt_obj, '$."dataClass"'), ''),
      nullif(json_extract_string(opt_obj, '$."class"'), ''),
      nullif(json_extract_string(opt_obj, '$."DataClass"'), ''),
      nullif(json_extract_string(opt_obj, '$."dataclass"'), ''),
      nullif(json_extract_string(opt_obj, '$."Dataclass"'), ''),
      '') AS class_text,
    coalesce(
      nullif(json_extract_string(opt_obj, '$."tablename"'), ''),
      nullif(json_extract_string(opt_obj, '$."tbname"'), ''),
      nullif(json_extract_string(opt_obj, '$."Tablename"'), ''),
      nullif(json_extract_string(opt_obj, '$."tableName"'), ''),
      nullif(json_extract_string(opt_obj, '$."tbName"'), ''),
      nullif(json_extract_string(opt_obj, '$."TBName"'), ''),
      '') AS table_name,
    coalesce(
      nullif(json_extract_string(opt_obj, '$."dbname"'), ''),
      nullif(json_extract_string(opt_obj, '$."databasename"'), ''),
      nullif(json_extract_string(opt_obj, '$."Databasename"'), ''),
      nullif(json_extract_string(opt_obj, '$."databaseName"'), ''),
      nullif(json_extract_string(opt_obj, '$."dbName"'), ''),
      '') AS database_name,
    coalesce(
      nullif(json_extract_string(opt_obj, '$."fieldname"'), ''),
      nullif(json_extract_string(opt_obj, '$."fdname"'), ''),
      nullif(json_extract_string(opt_obj, '$."fdName"'), ''),
      nullif(json_extract_string(opt_obj, '$."Fieldname"'), ''),
      '') AS field_name
  FROM optional_container
),
timed AS (
  SELECT *,
    CASE WHEN length(ts_text) BETWEEN 10 AND 12 THEN rpad(ts_text, 13, '0') ELSE ts_text END AS padded_ts
  FROM optional_fields
),
logs AS (
  SELECT *,
    CASE WHEN strpos(raw_user_id, ':') > 0 THEN substr(raw_user_id, 1, strpos(raw_user_id, ':') - 1)
         WHEN strpos(raw_user_id, ',') > 0 THEN substr(raw_user_id, 1, strpos(raw_user_id, ',') - 1)
         ELSE raw_user_id END AS user_id,
    CASE WHEN strpos(raw_user_id, ':') > 0 THEN substr(raw_user_id, strpos(raw_user_id, ':') + 1)
         WHEN strpos(raw_user_id, ',') > 0 THEN substr(raw_user_id, strpos(raw_user_id, ',') + 1)
         ELSE '' END AS send_to,
    CASE WHEN regexp_full_match(padded_ts, '[0-9]+')
          AND TRY_CAST(padded_ts AS HUGEINT) BETWEEN 0 AND 253402300799999
         THEN TRY_CAST(padded_ts AS BIGINT) END AS event_ms,
    CASE WHEN class_text = '' THEN 0
         WHEN regexp_full_match(class_text, '[+-]?[0-9]+') THEN TRY_CAST(class_text AS INTEGER) END AS data_class,
    CASE WHEN affect_text = '' THEN 0
         WHEN regexp_full_match(affect_text, '[+-]?[0-9]+') THEN TRY_CAST(affect_text AS BIGINT) END
      AS rows_affected,
    replace(command, '!*!', '"') AS command_text,
    replace(target_user_id, '!*!', '"') AS target_user_text,
    replace(target_role_ids, '!*!', '"') AS target_roles_text,
    value AS raw_log
  FROM timed
),
stamped AS (
  SELECT *,
    epoch_ms(event_ms) AS event_time,
    hour(epoch_ms(event_ms)) AS local_hour,
    CAST(epoch_ms(event_ms) AS DATE) AS local_date,
    ts_text || '_' || interface_no AS stamp
  FROM logs
)
